"""Deduplicate runs of consecutive lines across a corpus, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from playtrace.llm.documents import (
    WORD_PATTERN,
    bind,
    document_key,
    to_keyed_rows,
    text,
)
from playtrace.llm.suffix_array import longest_earlier_matches, sort_suffixes
from playtrace.sinks.workspace import Materializer, materialize, steps

MIN_RUN_CHARS = 50


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_lines: int = 1
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_lines`, `n_removed_lines` and `runs` for each row.

    Lines are split on `\\n` and compared exactly, using a 128-bit hash. A run of consecutive lines
    is removed if it also starts earlier in the same text or in one with a smaller id, has at least
    `min_lines` lines, and contains either `min_chars` code points or a boilerplate line. The first
    occurrence of a line is always kept. `runs` lists the maximal removed runs by `line` (zero-based)
    and `length`; they may overlap.

    A line of any length is boilerplate if it has a letter or digit and its later duplicates in the
    corpus total at least `min_chars` code points. Shorter lines are more likely to repeat by chance,
    so they need more duplicates to qualify. Less frequent short lines, blank lines and lines such
    as `}` are removed only as part of a longer run.

    A null or empty text counts as one empty line, and a text with no removals is returned unchanged.
    Null ids sort first, and different texts with the same id are ordered by hash. Rows with the same
    id and text count as one document, and each gets that document's result. Empty input returns an
    empty DataFrame.
    """
    deduplicated = _remove_duplicate_runs(
        docs.select("doc_id", "text"), min_chars, min_lines
    )
    return deduplicated.select(
        "key.doc_id",
        "text",
        size(split(coalesce("row.text", lit("")), "\n")).cast("long").alias("n_lines"),
        size(coalesce("removed", array())).cast("long").alias("n_removed_lines"),
        coalesce("runs", array()).alias("runs"),
    )


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_lines: int = 1
) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, preserving all input columns.

    A row is dropped if lines were removed and no words remain. If an `n_chars` column is present,
    it is recomputed for changed texts.
    """
    is_unchanged = col("removed").isNull()
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    deduplicated = _remove_duplicate_runs(docs, min_chars, min_lines).filter(
        is_unchanged | col("text").rlike(WORD_PATTERN)
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def _remove_duplicate_runs(
    docs: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    """Find duplicate runs with a suffix array of line hashes only, then remove them in a single join."""
    with steps(docs.sparkSession) as materializer:
        passages = materializer(
            _find_candidate_passages(docs, min_chars, min_lines, materializer)
        )
        runs = sort_array(collect_list(struct("line", "length"))).alias("runs")
        duplicate_runs = _find_duplicate_runs(
            passages, min_chars, min_lines, materializer
        )
        deletions = materialize(duplicate_runs.groupBy("key").agg(runs))

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), "removed"
        )
        return array_join(
            transform(remaining_indices, lambda index: all_lines[index]), "\n"
        )

    # Maximal runs have increasing end positions, so each adds only the lines past the previous run.
    removed_indices = expr("""flatten(transform(runs, (run, i) -> sequence(
            greatest(run.line, get(runs, i - 1).line + get(runs, i - 1).length),
            run.line + run.length - 1)))""")
    cleaned_text = when(
        col("removed").isNull() | col("row.text").isNull(), col("row.text")
    )
    cleaned_text = cleaned_text.otherwise(
        bind(split("row.text", "\n"), join_remaining_lines)
    )
    joined = to_keyed_rows(docs, document_key()).join(deletions, "key", "left")
    return joined.withColumn("removed", removed_indices).withColumn(
        "text", cleaned_text
    )


def _find_candidate_passages(
    docs: DataFrame, min_chars: int, min_lines: int, materializer: Materializer
) -> DataFrame:
    """Return the passages between unique lines that are large enough to contain a duplicate run.

    Each has its document's `key`, its first `line`, its `length` and its hashed `lines`. A line's
    `weight` is its length in code points, or `min_chars` for boilerplate, so that one boilerplate
    line meets the threshold on its own.
    """
    lines = materializer(
        docs.select(document_key().alias("key"), split(text(), "\n").alias("lines"))
        .select("key.*", posexplode_outer("lines").alias("place", "line"))
        .selectExpr(
            "doc_id",
            "digest",
            "place",
            "xxhash64(line) AS high",
            "xxhash64(1, line) AS low",
            "length(line) AS chars",
            r"line RLIKE r'[\p{L}\p{N}]' AS worded",
        )
    )
    # Count occurrences by distinct position, because duplicate rows count as one document.
    occurrence_key = expr(
        f"if(worded AND chars < {min_chars}, struct(doc_id, digest, place), NULL)"
    )
    weight_sql = f"if((copies - 1) * chars >= {min_chars}, {min_chars}, chars)"
    duplicate_lines = materializer(
        lines.groupBy("high", "low", "chars")
        .agg(count("*").alias("count"), count_distinct(occurrence_key).alias("copies"))
        .filter("count > 1")
        .selectExpr("high", "low", f"{weight_sql} AS weight")
    )
    boundaries_sql = """filter(sequence(0, size(shared)), i ->
        NOT get(shared, i).place - get(shared, i - 1).place <=> 1)"""
    passages_sql = """transform(slice(edges, 2, size(edges)), (stop, i) ->
        slice(shared, edges[i] + 1, stop - edges[i]))"""
    return (
        lines.join(duplicate_lines, ["high", "low"])
        .groupBy("doc_id", "digest")
        .agg(
            expr("sort_array(collect_set(struct(place, high, low, weight))) AS shared")
        )
        .selectExpr(
            "struct(doc_id, digest) AS key", "shared", f"{boundaries_sql} AS edges"
        )
        .selectExpr("key", f"explode_outer({passages_sql}) AS lines")
        .filter(f"size(lines) >= {min_lines}")
        .filter(
            f"aggregate(lines.weight, 0L, (total, weight) -> total + weight) >= {min_chars}"
        )
        .selectExpr("key", "lines[0].place AS line", "size(lines) AS length", "lines")
    )


def _find_duplicate_runs(
    passages: DataFrame, min_chars: int, min_lines: int, materializer: Materializer
) -> DataFrame:
    """Return `key`, `line` and `length` for the maximal runs that have an earlier occurrence.

    Only the first of a set of identical passages is added to the suffix array. The others are
    reported as duplicates in full.
    """
    content_hashes = expr("xxhash64(lines.high)"), expr("xxhash64(lines.low)")
    first_occurrences = materializer(
        passages.groupBy(*content_hashes)
        .agg(F.min(struct("key", "line", "lines")).alias("earliest"))
        .select("earliest.*")
        .orderBy("key.doc_id", "key.digest", "line")
        .withColumn("number", monotonically_increasing_id())
    )
    symbols = first_occurrences.selectExpr(
        "number AS key", "posexplode_outer(lines) AS (place, hashed)"
    ).selectExpr(
        "key", "place", "struct(hashed.high, hashed.low) AS symbol", "hashed.weight"
    )
    matches = longest_earlier_matches(
        sort_suffixes(symbols.drop("weight"), materializer), materializer
    )
    weighted_matches = matches.filter("matched > 0").join(
        symbols.drop("symbol"), ["key", "place"]
    )
    matched_runs = (
        _filter_maximal_runs(weighted_matches, min_chars, min_lines)
        .withColumnRenamed("key", "number")
        .join(first_occurrences, "number")
        .selectExpr("key", "line + place AS line", "matched AS length")
    )
    duplicate_passages = passages.join(first_occurrences, ["key", "line"], "left_anti")
    return matched_runs.union(duplicate_passages.select(*matched_runs.columns))


def _filter_maximal_runs(
    matches: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    """Keep matches (`key`, `place`, `matched`) that meet the thresholds and are not contained in another.

    Every line in a match has its own match row, so the total weight can be computed from the
    cumulative weight at the match's last line.
    """
    passage_window = Window.partitionBy("key").orderBy("place")
    cumulative_weights = matches.withColumn(
        "through", F.sum("weight").over(passage_window)
    )
    fields = struct("place", "matched", "weight", "through")
    passages = cumulative_weights.groupBy("key").agg(
        sort_array(collect_list(fields)).alias("lines")
    )
    runs = expr(
        f"""filter(lines, (head, i) ->
            head.matched >= {min_lines}
            AND lines[i + head.matched - 1].through - head.through + head.weight >= {min_chars}
            AND (i = 0 OR lines[i - 1].place + lines[i - 1].matched < head.place + head.matched))"""
    )
    return passages.select("key", inline(runs)).select("key", "place", "matched")
