import random
from itertools import combinations

import pytest

from playtrace.llm.near_dedup import (
    covering_masks,
    cluster_near_duplicates,
    drop_near_duplicates,
    cluster_fingerprints,
)
from playtrace.llm.queries import near_copy_groups
from playtrace.sinks.workspace import steps
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
    write_corpus,
)
from tests.llm.test_fingerprints import (
    clustered_fingerprints,
    distance,
    reference_simhash,
)
from tests.support import assert_rows


def reference_components(fingerprints: list[int]) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(list(components), 2):
        if distance(left, right) <= 3 and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_fingerprints_and_components_match_brute_force(spark, tmp_path, medium_sample):
    rng = random.Random(16)
    words = random_text(rng, 600).split()
    mutated_rows = []
    for doc_id in range(40):
        words[rng.randrange(len(words))] = "CHANGED"
        mutated_rows.append((5000 + doc_id, " ".join(words), "en", "a"))
    records = edge_case_rows() + mutated_rows + read_sample_rows(medium_sample)
    fingerprints = [
        reference_simhash((text or "").encode().lower().split(), 3)
        for _, text, *_ in records
    ]
    components = reference_components(fingerprints)
    min_ids = {}
    for (doc_id, *_), value in zip(records, fingerprints):
        if doc_id is not None:
            min_ids[components[value]] = min(
                doc_id, min_ids.get(components[value], doc_id)
            )
    result_df = near_copy_groups(spark, write_corpus(tmp_path, records))
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert_rows(
        result_df,
        [
            (row[0], f"{value % 2**64:016x}", min_ids.get(components[value]))
            for row, value in zip(records, fingerprints)
        ],
    )


@pytest.mark.parametrize("radius", range(4))
def test_masks_cover_all_pairs_within_radius(radius):
    masks = covering_masks(radius)
    assert min(mask.bit_count() for mask in masks) >= 32
    for bits in combinations(range(64), radius):
        diff_mask = sum(2**bit for bit in bits)
        assert any(not mask & diff_mask for mask in masks)


def test_bucket_splitting_preserves_connected_components(spark):
    fingerprints = clustered_fingerprints(random.Random(17))
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    with steps(spark) as materialize:
        roots = dict(
            cluster_fingerprints(df, 3, materialize, bucket_limit=16).collect()
        )
    actual = {
        frozenset(v for v in roots if roots[v] == root) for root in roots.values()
    }
    assert actual == {
        component
        for component in reference_components(fingerprints).values()
        if len(component) > 1
    }


def test_keeps_one_row_per_cluster(spark):
    text = random_text(random.Random(18), 2000)
    near_duplicates = [
        (2, text.upper(), "en", "a"),
        (1, text + " more", None, "b"),
        (None, text, "en", "a"),
    ]
    docs_df = make_documents_df(spark, edge_case_rows() + near_duplicates)
    blank_rows = [row for row in edge_case_rows() if not (row[1] or "").split()]
    expected = {*edge_case_rows(), near_duplicates[1]} - set(blank_rows[1:])
    assert_rows(
        drop_near_duplicates(docs_df),
        make_documents_df(spark, list(expected)).collect(),
    )


def test_cluster_near_duplicates_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
