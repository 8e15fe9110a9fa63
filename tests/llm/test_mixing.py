import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from playtrace.llm.documents import document_key
from playtrace.llm.mixing import WILDCARD, CorpusMix, MixConfig
from playtrace.llm.prefix_sums import hash_progress, with_prefix_sum
from playtrace.llm.queries import MIX_CONFIG, source_mix
from tests.llm.corpus import make_documents_df, edge_case_rows, read_sample_rows
from tests.support import assert_rows


def test_redistributes_quota_shortfall_to_siblings_first(spark):
    token_counts = {
        ("en", "a"): 1000,
        ("en", "b"): 10,
        ("de", "a"): 1000,
        ("fr", "a"): 20,
    }
    token_counts |= {("en", "wiki"): 50, ("en", "code"): 1000, ("en", "spam"): 1000}
    records = [
        (n, "w " * size, *leaf) for n, (leaf, size) in enumerate(token_counts.items())
    ]
    config = MixConfig(
        domains={"wiki": "reference", "code": "code"},
        weights={
            ("web",): 2,
            (WILDCARD, "en"): 9,
            ("web", "en"): 3,
            (WILDCARD, WILDCARD, "spam"): 0,
        },
        tokens=1000,
        max_epochs=2,
    )
    # Reference is capped at 100 of its 250 tokens, leaving 600 for web and 300 for code. French is
    # capped at 40 of its 120, so English gets 3/4 of 560, and source a covers source b's shortfall.
    assert_rows(
        CorpusMix(make_documents_df(spark, records), config)
        .budgets()
        .select("lang", "source", "quota"),
        [
            *[("en", "a", 400), ("en", "b", 20), ("de", "a", 140), ("fr", "a", 40)],
            *[("en", "wiki", 100), ("en", "code", 300), ("en", "spam", 0)],
        ],
    )


def test_each_leaf_samples_up_to_quota_in_seeded_epoch_order(spark):
    rng = random.Random(3)
    records = edge_case_rows() + [
        (
            n,
            "w " * rng.randint(0, 400),
            rng.choice(["en", "de", None]),
            rng.choice("aaaabc"),
        )
        for n in range(600)
    ]
    docs_df = make_documents_df(spark, records)
    config = MixConfig(weights={(WILDCARD, None): 0.5}, share=1.2, seed=5)
    mix = CorpusMix(docs_df, config)
    quotas = {(row.lang, row.source): row for row in mix.budgets().collect()}
    total_tokens = sum(len((text or "").encode().split()) for _, text, *_ in records)
    assert sum(row.quota for row in quotas.values()) == round(1.2 * total_tokens)

    draws = [
        xxhash64(lit(5), lit(epoch).cast("long"), document_key()) for epoch in range(4)
    ]
    candidates_by_leaf = defaultdict(list)
    for row in docs_df.select(
        "doc_id", "text", "lang", "source", array(*draws).alias("at")
    ).collect():
        size = len((row.text or "").encode().split())
        candidates_by_leaf[row.lang, row.source] += [
            (sort_key, size, row.doc_id) for sort_key in enumerate(row.at)
        ]
    expected = []
    for leaf, candidates in candidates_by_leaf.items():
        available_tokens = quotas[leaf].stock
        quota = quotas[leaf].quota
        running_total = 0
        for sort_key, group in groupby(
            sorted(candidates, key=itemgetter(0)), itemgetter(0)
        ):
            _, sizes, doc_ids = zip(*group)
            if (
                sort_key[0] * available_tokens < quota
                and running_total + sum(sizes) / 2 <= quota
            ):
                expected += [(doc_id, *sort_key) for doc_id in doc_ids]
            running_total += sum(sizes)
    assert_rows(mix.draws().select("doc_id", "epoch", "draw"), expected)
    assert mix.documents().columns == docs_df.columns
    sampled_counts = Counter(row.doc_id for row in mix.documents().collect())
    assert sampled_counts == Counter(doc_id for doc_id, *_ in expected)


def test_training_mix_matches_domain_weights(spark, medium_sample):
    tokens_by_domain = dict(
        source_mix(spark, medium_sample).groupBy("domain").sum("n_tokens").collect()
    )
    budget = MIX_CONFIG.share * sum(
        len(text.split()) for _, text, *_ in read_sample_rows(medium_sample)
    )
    for domain, tokens in tokens_by_domain.items():
        assert tokens / budget == pytest.approx(MIX_CONFIG.weights[domain,], abs=0.07)


def test_corpus_mix_handles_empty_input(spark):
    assert (
        CorpusMix(make_documents_df(spark, []), MixConfig(), col("n_chars"))
        .documents()
        .collect()
        == []
    )


@pytest.mark.parametrize(
    "change",
    [
        {"share": -1},
        {"max_epochs": 0},
        {"weights": {("a",): -1}},
        {"weights": {"web": 1}},
    ],
)
def test_rejects_invalid_mix_config(change):
    with pytest.raises(ValueError):
        replace(MixConfig(), **change)


def test_prefix_sum_accumulates_across_buckets_within_group(spark):
    df = spark.range(300).selectExpr(
        "id", "nullif(id % 3, 0) AS owner", "xxhash64(id) AS draw"
    )
    running_totals, expected = Counter(), []
    for row in sorted(df.collect(), key=lambda row: row.draw):
        expected.append((*row, running_totals[row.owner]))
        running_totals[row.owner] += row.id
    progress = hash_progress(col("draw"))
    assert_rows(
        with_prefix_sum(df, col("id"), col("owner"), ["draw"], progress), expected
    )
