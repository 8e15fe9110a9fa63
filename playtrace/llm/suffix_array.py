"""Build a suffix array over many symbol sequences and use it to find repeated substrings.

Each input row has the integer `key` of its sequence, its position (`place`), and a `symbol`: a
struct whose field `high` is a uniform 64-bit hash. Sequences are ordered by key. A symbol that
occurs only once cannot be part of a repeat, so it is dropped and terminates the preceding suffixes.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    expr,
    greatest,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from playtrace.llm.prefix_sums import hash_progress, with_prefix_sum
from playtrace.sinks.workspace import Materializer

# Number of suffix array blocks merged into one by each pass over the LCP intervals.
_FAN_IN = 1024

# While any tie group exceeds this size, ties are counted in buckets instead of sorted in full.
_SMALL_TIE = 256

# Maximum number of suffix pairs to broadcast when advancing them; larger sets are shuffled.
_MAX_BROADCAST_PAIRS = 100_000


def sort_suffixes(symbols: DataFrame, materialize: Materializer) -> DataFrame:
    """Rank the suffixes of materialized symbols by prefix doubling (Manber and Myers, 1993).

    Each suffix (`key`, `place`) gets its `length`, its `rank` (the number of smaller suffixes),
    and the number of suffixes sharing that rank (`equals`). `ranks[k]` is its rank by the first
    2**k symbols. Final ranks are never recomputed, so each iteration reads only the contiguous
    runs that are at least as long as the current prefix.
    """
    suffixes = materialize(_rank_by_first_symbol(symbols, materialize))
    suffix_count = suffixes.count()
    finished, prefix_length = [], 1
    while True:
        is_tied = expr(f"equals > 1 AND length >= {prefix_length}")
        (max_tie_size,) = suffixes.filter(is_tied).agg(F.max("equals")).first()
        if max_tie_size is None:
            break
        finished.append(suffixes.filter(f"stretch < {prefix_length}"))
        next_rank = lead("rank", prefix_length).over(
            Window.partitionBy("key").orderBy("place")
        )
        paired = suffixes.filter(f"stretch >= {prefix_length}").withColumn(
            "next",
            when(is_tied, when(col("length") > prefix_length, next_rank).otherwise(-1)),
        )
        refined = (
            _sort_ties(paired)
            if max_tie_size <= _SMALL_TIE
            else _count_ties(paired, suffix_count)
        )
        suffixes = materialize(_update_ranks(refined).select(*suffixes.columns))
        prefix_length *= 2
    return materialize(
        reduce(DataFrame.union, finished, suffixes).drop("stretch").hint("rebalance")
    )


def longest_earlier_matches(
    suffixes: DataFrame, materialize: Materializer
) -> DataFrame:
    """For each suffix (`key`, `place`), find the longest prefix that also starts earlier.

    Its length, `matched`, is the depth of the deepest longest-common-prefix (LCP) interval in which
    the suffix is not the earliest. Identical suffixes are deduplicated to their earliest occurrence
    before computing intervals, since the others match it in full.
    """
    earliest = F.min(struct("key", "place", "length", "ranks")).alias("suffix")
    entries = materialize(suffixes.groupBy("rank", "equals").agg(earliest))
    depths = _interval_depths(
        _build_lcp_array(entries, suffixes, materialize), materialize
    )
    default_depths = entries.select("suffix.key", "suffix.place", lit(0).alias("depth"))
    max_depths = (
        default_depths.union(depths)
        .groupBy("key", "place")
        .agg(F.max("depth").alias("depth"))
    )
    return suffixes.join(max_depths, ["key", "place"], "left").select(
        "key", "place", coalesce("depth", "length").alias("matched")
    )


def _rank_by_first_symbol(symbols: DataFrame, materialize: Materializer) -> DataFrame:
    repeated = materialize(
        symbols.groupBy("symbol").agg(F.count("*").alias("equals")).filter("equals > 1")
    )
    alphabet = with_prefix_sum(
        repeated, col("equals"), lit(0), ["symbol"], hash_progress(col("symbol.high"))
    )
    sequence_window = Window.partitionBy("key").orderBy("place")
    run_window = Window.partitionBy("key", "dropped")
    return (
        symbols.join(alphabet, "symbol")
        .withColumn("dropped", col("place") - row_number().over(sequence_window))
        .select(
            "key",
            "place",
            (F.max("place").over(run_window) - col("place") + 1).alias("length"),
            F.count("*").over(run_window).alias("stretch"),
            col("before").alias("rank"),
            "equals",
            array("before").alias("ranks"),
        )
    )


def _count_ties(paired: DataFrame, suffix_count: int) -> DataFrame:
    """Add the counts of same-rank suffixes with a smaller (`before`) and equal (`count`) `next`."""
    pair_counts = paired.filter("next IS NOT NULL").groupBy("rank", "next").count()
    rank_offsets = with_prefix_sum(
        pair_counts, col("count"), col("rank"), ["next"], col("next") / suffix_count
    )
    return paired.join(rank_offsets, ["rank", "next"], "left")


def _sort_ties(paired: DataFrame) -> DataFrame:
    """Compute `_count_ties` in one shuffle, partitioning rows with a null `next` by sequence."""
    is_tied = col("next").isNotNull()
    tie_window = Window.partitionBy("tie").orderBy("next")
    return paired.withColumn(
        "tie", expr("nvl2(next, rank, -1 - abs(key))")
    ).withColumns(
        {
            "before": when(is_tied, F.rank().over(tie_window) - 1),
            "count": when(
                is_tied, F.count("*").over(Window.partitionBy("tie", "next"))
            ),
        }
    )


def _update_ranks(suffixes: DataFrame) -> DataFrame:
    rank = col("rank") + coalesce("before", lit(0))
    return suffixes.withColumns(
        {
            "rank": rank,
            "equals": coalesce("count", "equals"),
            "ranks": concat("ranks", array(rank)),
        }
    )


def _build_lcp_array(
    entries: DataFrame, suffixes: DataFrame, materialize: Materializer
) -> DataFrame:
    """Build the LCP array: each entry's `rank`, `start` and `lcp` with the previous entry.

    The number of matching ranks gives the highest bit of two suffixes' LCP length. Both then
    advance by that bit's value, and the suffixes at the new positions give the next bit.
    """
    shared_ranks = expr(
        "size(filter(zip_with(one.ranks, other.ranks, (a, b) -> a = b), same -> same))"
    )
    skip = when(
        col("other").isNotNull() & (shared_ranks > 0), F.pow(2, shared_ranks - 1)
    ).otherwise(0)
    can_extend = expr("skip > 1 AND skip < least(one.length, other.length)")

    previous = entries.selectExpr("rank + equals AS rank", "suffix AS other")
    pairs = entries.join(previous, "rank", "left").selectExpr(
        "rank",
        "struct(suffix.key, suffix.place) AS start",
        "suffix AS one",
        "other",
        "0 AS lcp",
    )
    finished = []
    while True:
        pairs = pairs.withColumn("skip", skip.cast("int"))
        pairs = materialize(pairs.withColumn("lcp", col("lcp") + col("skip")))
        finished.append(pairs.filter(~can_extend).select("rank", "start", "lcp"))
        pairs = pairs.filter(can_extend)
        if not (count := pairs.count()):
            return reduce(DataFrame.union, finished)
        pairs = _advance_pairs(pairs, count, suffixes)


def _advance_pairs(pairs: DataFrame, count: int, suffixes: DataFrame) -> DataFrame:
    """Advance both suffixes in each of the `count` pairs by `skip` symbols, using a single join."""
    lookup_keys = pairs.selectExpr(
        "*", "explode(array(one, other)) AS side"
    ).selectExpr("rank", "start", "lcp", "side.key", "side.place + skip AS place")
    lookup_keys = (
        broadcast(lookup_keys) if count <= _MAX_BROADCAST_PAIRS else lookup_keys
    )
    return (
        lookup_keys.join(suffixes.drop("rank", "equals"), ["key", "place"])
        .groupBy("rank", "start", "lcp")
        .agg(collect_list(struct("key", "place", "length", "ranks")).alias("sides"))
        .selectExpr("rank", "start", "sides[0] AS one", "sides[1] AS other", "lcp")
    )


def _interval_depths(entries: DataFrame, materialize: Materializer) -> DataFrame:
    """Return (`key`, `place`, `depth`) for LCP intervals in which an entry is not the earliest.

    One interval may span a third of the array, so intervals are first split into small blocks.
    Only entries that can affect results outside their block are passed to the next, wider level.
    """
    (max_rank,) = entries.agg(F.max("rank")).first()
    results, width = [], 1
    while not results or width <= (max_rank or 0):
        width *= _FAN_IN
        local_depths = materialize(_block_local_depths(entries, width))
        results.append(
            local_depths.filter("depth > 0").select("start.key", "start.place", "depth")
        )
        # To keep the array valid, each open entry takes the min LCP across those dropped before it.
        reverse_window = Window.partitionBy("stretch").orderBy(desc("rank"))
        next_open = F.min(when(col("open"), struct("rank", "start"))).over(
            reverse_window
        )
        grouped = local_depths.withColumn("heir", next_open).groupBy("stretch", "heir")
        entries = grouped.agg(F.min("lcp").alias("lcp")).select("heir.*", "lcp")
    return reduce(DataFrame.union, results)


def _block_local_depths(entries: DataFrame, width: int) -> DataFrame:
    """Add each entry's maximum `depth` within its block (`stretch`), and whether it stays `open`.

    An entry is open if it is at a block boundary, or is the earliest in an interval touching one.
    No interval spans two first symbols, so each entry is checked only at the depths that occur for
    its own first symbol.
    """
    block_window = Window.partitionBy("stretch").orderBy("rank")
    next_lcp = lead("lcp").over(block_window)
    block_entries = entries.withColumn(
        "stretch", expr(f"rank div {width}")
    ).withColumns(
        {
            "at_edge": next_lcp.isNull() | (row_number().over(block_window) == 1),
            "deepest": greatest("lcp", next_lcp),
            "initial": count_if(col("lcp") == 0).over(block_window),
        }
    )
    depths = collect_set("lcp").over(Window.partitionBy("stretch", "initial"))
    members = block_entries.withColumn("depths", depths).select(
        *block_entries.drop("deepest", "initial").columns,
        expr(
            "explode_outer(filter(depths, depth -> depth BETWEEN 1 AND deepest)) AS depth"
        ),
    )
    depth_window = Window.partitionBy("stretch", "depth").orderBy("rank")
    interval_window = Window.partitionBy("stretch", "depth", "interval")
    return (
        members.withColumn(
            "interval", count_if(col("lcp") < col("depth")).over(depth_window)
        )
        .withColumns(
            {
                "earliest": F.min("start").over(interval_window),
                "cut": F.max("at_edge").over(interval_window),
            }
        )
        .groupBy("stretch", "rank", "start", "lcp")
        .agg(
            expr("coalesce(max(if(start > earliest, depth, 0)), 0) AS depth"),
            expr(
                "any(at_edge OR depth IS NOT NULL AND cut AND start = earliest) AS open"
            ),
        )
    )
