import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from playtrace.llm.packing import tokenize_and_chunk, assemble_sequences, pack_chunks
from playtrace.llm.packing_plan import (
    solve_knapsack,
    plan_sequences,
    solve_configuration_lp,
)
from playtrace.llm.queries import WORD_TOKENIZER, packed_sequences
from playtrace.llm.tokenizing import read_tokenizer
from tests.llm.corpus import (
    make_documents_df,
    make_records,
    edge_case_rows,
    reference_token_ids,
    read_sample_rows,
)
from tests.support import assert_rows


def reference_pieces(records: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text, *_ in records:
        ids = np.array(reference_token_ids(WORD_TOKENIZER, text) + [1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def check_sequence_lengths(packed_df, capacity: int) -> Counter:
    """Assert that chunks are contiguous and within capacity, and return each sequence's length."""
    sequence_lengths = Counter()
    for row in sorted(packed_df.select("sequence_id", "offset", "length").collect()):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_sample_packs_into_near_minimum_sequence_count(spark, medium_sample):
    result = packed_sequences(spark, medium_sample)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
        "sequence_id:bigint,offset:bigint>"
    )
    chunks = reference_pieces(read_sample_rows(medium_sample), 4096)
    assert_rows(
        result.select(result.columns[:5]), [(*c[:4], zlib.crc32(c[4])) for c in chunks]
    )
    sequence_lengths = check_sequence_lengths(result, 4096)
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 4096) + 1


def test_packs_and_assembles_edge_cases_and_skewed_lengths(spark):
    records = (
        edge_case_rows()
        + make_records(["a b c"] * 500 + ["a " * 63, "a " * 64])
        + [(1, "a", "", "")] * 70
    )
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, records), read_tokenizer(WORD_TOKENIZER), 1, 64
    )
    packed_df = pack_chunks(chunks_df, 64)
    expected = reference_pieces(records, 64)
    assert_rows(packed_df.select(chunks_df.columns), expected)
    sequence_lengths = check_sequence_lengths(packed_df, 64)

    unpacked = Counter()
    for row in assemble_sequences(packed_df).collect():
        assert len(row.ids) == 4 * sequence_lengths[row.sequence_id]
        offsets = 4 * np.cumsum([0, *row.lengths])
        unpacked.update(
            (doc_id, bytes(row.ids[a:b]))
            for doc_id, a, b in zip(row.doc_ids, offsets, offsets[1:])
        )
    assert unpacked == Counter((chunk[0], chunk[4]) for chunk in expected)


def test_packing_handles_empty_input_and_rejects_oversized_chunks(spark):
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, []), read_tokenizer(WORD_TOKENIZER), 1, 8
    )
    assert pack_chunks(chunks_df, 8).collect() == []
    with pytest.raises(ValueError):
        pack_chunks(spark.range(1, 10).toDF("length"), 8)


def test_knapsack_matches_dynamic_programming_reference():
    rng = np.random.default_rng(19)
    for _ in range(300):
        prices = np.arange(61) * rng.uniform(0.7, 1, 61) * (rng.random(61) < 0.2)
        prices[rng.integers(1, 61)] += 1
        best = [0.0]
        for capacity in range(1, 61):
            best.append(
                max(
                    prices[size] + best[capacity - size]
                    for size in range(1, capacity + 1)
                )
            )
        selected = list(solve_knapsack(prices))
        assert sum(selected) <= 60 and prices[selected].all()
        assert prices[selected].sum() == pytest.approx(best[-1], rel=3e-4)


def test_knapsack_skips_high_density_lengths_that_waste_capacity():
    prices = np.zeros(301)
    prices[201:261] = 1.1 * np.arange(201, 261)
    prices[100] = 100
    assert solve_knapsack(prices) == (100, 100, 100)


def test_configuration_lp_finds_optimum_missed_by_best_fit():
    # Johnson's example: best-fit decreasing uses 11 sequences where the optimum is 9.
    histogram = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert sum(solve_configuration_lp(histogram, 100).values()) == pytest.approx(
        9e9, rel=1e-3
    )
    assert plan_sequences(histogram, 100).total() == pytest.approx(9e9, rel=1e-3)


@pytest.mark.parametrize("most", [1, 30, 10**10])
def test_plan_covers_histogram_exactly_and_is_near_optimal(most):
    rng = random.Random(most)
    histogram = Counter()
    optimum = 0
    for _ in range(150):
        offsets = [0, *sorted(rng.sample(range(1, 200), 3)), 200]
        count = rng.randint(1, most)
        optimum += count
        for start, stop in zip(offsets, offsets[1:]):
            histogram[stop - start] += count
    plan = plan_sequences(histogram, 200)
    planned_histogram = Counter()
    for lengths, count in plan.items():
        assert sum(lengths) <= 200
        for length in lengths:
            planned_histogram[length] += count
    assert planned_histogram == histogram
    assert plan.total() <= 1.01 * optimum + 1
