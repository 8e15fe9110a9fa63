import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import takewhile

import pytest

from playtrace.llm import suffix_array
from playtrace.llm.line_dedup import dedup_lines, remove_repeated_lines
from playtrace.llm.queries import deduplicated_lines
from playtrace.sinks.workspace import steps
from tests.llm.corpus import (
    make_documents_df,
    make_records,
    edge_case_rows,
    read_sample_rows,
)
from tests.support import assert_rows


def reference_dedup(
    records: list[tuple], min_chars: int, min_lines: int
) -> list[tuple]:
    """Deduplicate by comparing each suffix with all earlier ones that start with the same line."""
    seen_suffixes, expected = defaultdict(list), []
    line_counts = Counter(line for _, text, *_ in records for line in text.split("\n"))
    alnum_lines = (line for line in line_counts if any(map(str.isalnum, line)))
    boilerplate = {
        line for line in alnum_lines if (line_counts[line] - 1) * len(line) >= min_chars
    }
    for doc_id, text, *_ in sorted(records):
        lines, removed, runs = text.split("\n"), set(), []
        for pos, line in enumerate(lines):
            suffix = lines[pos:]
            common_prefixes = (
                takewhile(lambda pair: pair[0] == pair[1], zip(suffix, other))
                for other in seen_suffixes[line]
            )
            length = max((len(list(pairs)) for pairs in common_prefixes), default=0)
            run = suffix[:length]
            if length >= min_lines and (
                sum(map(len, run)) >= min_chars or boilerplate & set(run)
            ):
                if pos + length - 1 not in removed:
                    runs.append({"line": pos, "length": length})
                removed |= set(range(pos, pos + length))
            seen_suffixes[line].append(suffix)
        deduped_text = "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed
        )
        expected.append((doc_id, deduped_text, len(lines), len(removed), runs))
    return expected


def overlapping_repeat_sequences(rng: random.Random) -> list[list[str]]:
    """Generate low-cardinality line sequences with nested, overlapping and periodic repeats."""
    alphabet = ["", "a", "bb", "cccc"]
    sequences = [rng.choices(alphabet, k=rng.randint(1, 30)) for _ in range(60)]
    for i in range(40):
        variant = list(rng.choice(sequences))
        variant[rng.randrange(len(variant))] = rng.choice([*alphabet, f"unique {i}"])
        sequences.append(variant)
    sequences += [
        ["a"] * 31 + ["bb"],
        ["a"] * 23 + ["cccc"],
        ["a", "bb"] * 14,
        sequences[0],
    ]
    rng.shuffle(sequences)
    return sequences


@pytest.mark.parametrize("signs", ["}-*", "}-c"], ids=["by length", "with boilerplate"])
def test_nested_and_periodic_repeats_match_brute_force(spark, monkeypatch, signs):
    monkeypatch.setattr(suffix_array, "_FAN_IN", 8)
    texts = (
        "\n".join(lines) for lines in overlapping_repeat_sequences(random.Random(10))
    )
    records = make_records(
        text.translate(str.maketrans("abc", signs)) for text in texts
    )
    result_df = dedup_lines(make_documents_df(spark, records), min_chars=9, min_lines=3)
    assert_rows(result_df, reference_dedup(records, 9, 3))


def test_sample_dedup_matches_brute_force(spark, small_sample):
    expected = reference_dedup(read_sample_rows(small_sample), 50, 1)
    assert any(runs for *_, runs in expected)
    assert_rows(deduplicated_lines(spark, small_sample), expected)


def test_removes_short_boilerplate_but_keeps_blank_trivial_and_rare_lines(spark):
    pages = [
        f"top {n}\nShare this\nbody {n}\n\nmore {n}\n}}\nend {n}\nÜber"
        for n in range(60)
    ]
    rare_texts = [f"note {n}\nSee you soon, I hope." for n in range(2)]
    records = make_records(pages + rare_texts)
    deduped_pages = [
        page.replace("\nShare this", "").replace("\nÜber", "") for page in pages[1:]
    ]
    expected = list(enumerate([pages[0], *deduped_pages, *rare_texts]))
    # Duplicate rows count as one document, so they do not turn the rare line into boilerplate.
    result_df = dedup_lines(make_documents_df(spark, records + records[-1:] * 9))
    assert_rows(result_df.select("doc_id", "text"), expected + expected[-1:] * 9)


@pytest.mark.parametrize("small_tie", [0, 256])
def test_suffix_ranks_match_sorted_order(spark, monkeypatch, small_tie):
    monkeypatch.setattr(suffix_array, "_SMALL_TIE", small_tie)
    rng = random.Random(11)
    sequences = [
        rng.choices([-(2**62), 5, 2**62], k=rng.randint(1, 9)) for _ in range(40)
    ]
    rows = [
        (key, pos, (high,))
        for key, seq in enumerate(sequences)
        for pos, high in enumerate(seq)
    ]
    suffixes = {(key, pos): tuple(sequences[key][pos:]) for key, pos, _ in rows}
    sorted_suffixes = sorted(suffixes.values())
    counts = Counter(suffixes.values())
    with steps(spark) as materialize:
        symbols_df = materialize(
            spark.createDataFrame(
                rows, "key long, place int, symbol struct<high: long>"
            )
        )
        assert_rows(
            suffix_array.sort_suffixes(symbols_df, materialize).select(
                "key", "place", "rank", "equals"
            ),
            [
                (*key_pos, bisect_left(sorted_suffixes, suffix), counts[suffix])
                for key_pos, suffix in suffixes.items()
            ],
        )


def test_preserves_schema_and_edge_case_rows_and_drops_emptied_documents(spark):
    notice = "This notice is long enough to count as a run all by itself."
    first_row = (1, f"{notice}\n}}", "en", "a")
    later_rows = [
        (2, f"own\n{notice}\n}}\nwörds\n}}", None, None),
        (3, f"{notice}\n ", "en", "a"),
    ]
    docs_df = make_documents_df(spark, [*edge_case_rows(), first_row, *later_rows])
    result_df = remove_repeated_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected_df = make_documents_df(
        spark, [*edge_case_rows(), first_row, (2, "own\nwörds\n}", None, None)]
    )
    assert_rows(result_df, expected_df.collect())


def test_dedup_lines_handles_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
