import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from playtrace.llm.fingerprints import (
    MAX_TERM_WEIGHT,
    block_masks,
    count_neighbours,
    fingerprint_documents,
    find_near_pairs,
)
from tests.llm.corpus import make_documents_df, edge_case_rows, read_sample_rows
from tests.support import assert_rows


def reference_simhash(
    words: list[bytes], shingle_size: int, weight_fn=lambda term: 1
) -> int:
    """Compute the SimHash of the word shingles as a signed 64-bit integer."""
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    terms = [b" ".join(words[start : start + shingle_size]) for start in starts]
    hashes = np.array([xxhash.xxh64_intdigest(term, 42) for term in terms], "<u8")
    bits = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .astype(int)
    )
    bit_sums = np.array([weight_fn(term) for term in terms], int) @ (2 * bits - 1)
    return int(np.packbits(bit_sums > 0, bitorder="little").view("<i8")[0])


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def clustered_fingerprints(rng: random.Random) -> list[int]:
    """Generate a dense cluster varying in a few bits, sparse ones over all bits, and outliers."""

    def flip_bits(centre: int, bits: list[int], max_flips: int) -> int:
        return centre ^ sum(
            2**bit for bit in rng.sample(bits, rng.randint(0, max_flips))
        )

    centre, variable_bits = rng.getrandbits(64), [63, *rng.sample(range(63), 17)]
    fingerprints = [flip_bits(centre, variable_bits, 9) for _ in range(300)]
    for centre in [0, *(rng.getrandbits(64) for _ in range(40))]:
        fingerprints += [
            flip_bits(centre, list(range(64)), 4) for _ in range(rng.randint(1, 8))
        ]
    return [value - 2**64 * (value >> 63) for value in fingerprints]


def test_fingerprints_match_reference_weighted_simhash(spark, small_sample):
    def reference_fingerprint(text: str) -> int:
        words = text.lower().encode().split()
        return reference_simhash(words, 2, lambda term: min(len(term), MAX_TERM_WEIGHT))

    records = edge_case_rows() + read_sample_rows(small_sample)
    expected = [
        (doc_id, reference_fingerprint(text or "")) for doc_id, text, *_ in records
    ]
    assert_rows(fingerprint_documents(make_documents_df(spark, records)), expected)


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (2, 3), (3, 6)])
def test_block_masks_cover_all_pairs_within_radius(radius, blocks):
    masks = block_masks(radius, blocks)
    for bits in combinations(range(64), radius):
        diff_mask = sum(2**bit for bit in bits)
        assert any(not mask & diff_mask for mask in masks)


def test_neighbour_counts_match_brute_force_with_split_buckets(spark):
    fingerprints = clustered_fingerprints(random.Random(14))
    df = spark.createDataFrame(
        [*enumerate(fingerprints), (-1, None)], "doc_id long, fingerprint long"
    )
    expected = [(-1, None, None)]
    for doc_id, fingerprint in enumerate(fingerprints):
        near_ids = [
            other_id
            for other_id, value in enumerate(fingerprints)
            if distance(fingerprint, value) <= 3
        ]
        expected.append((doc_id, len(near_ids) - 1, min(near_ids)))
    result_df = count_neighbours(df, bucket_limit=16)
    assert_rows(result_df.select("doc_id", "n_near", "first_near_id"), expected)


def test_finds_each_near_pair_exactly_once(spark):
    fingerprints = clustered_fingerprints(random.Random(15))
    df = spark.createDataFrame(
        list(enumerate(fingerprints)), "doc_id long, fingerprint long"
    )
    pairs = [
        (*pair, distance(*pair)) for pair in combinations(sorted(set(fingerprints)), 2)
    ]
    assert_rows(find_near_pairs(df, 4, 7), [pair for pair in pairs if pair[2] <= 4])


def test_count_neighbours_handles_empty_input(spark):
    assert (
        count_neighbours(fingerprint_documents(make_documents_df(spark, []))).collect()
        == []
    )
