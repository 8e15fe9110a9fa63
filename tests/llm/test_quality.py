import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from playtrace.llm.quality import QualityRules, evaluate_quality, filter_by_quality
from playtrace.llm.queries import quality_verdicts
from playtrace.llm.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    fit_cohorts,
)
from playtrace.sinks.workspace import steps
from tests.llm.corpus import (
    make_documents_df,
    make_records,
    edge_case_rows,
    random_text,
    read_sample_rows,
    write_corpus,
)
from tests.support import assert_rows


def reference_statistics(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_match_reference_and_verdicts_match_held_out_labels(
    spark, tmp_path, medium_sample
):
    rng = random.Random(6)
    fragments = [
        "a ",
        "b ",
        "ab",
        "c\t",
        "\n",
        "\r\n",
        "#",
        "<é>",
        " ",
        "\x0b",
        "\U0001f600 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(200)]
    records = [(-1 - n, text, "xx", "x") for n, text in enumerate(texts)]
    records += edge_case_rows() + read_sample_rows(medium_sample)
    result = quality_verdicts(spark, write_corpus(tmp_path, records))
    expected = [
        (doc_id, *reference_statistics(text or "")) for doc_id, text, *_ in records
    ]
    assert_rows(result.select(result.columns[:7]), expected)
    assert [dtype for _, dtype in result.dtypes[:8]] == ["bigint"] * 6 + ["boolean"] * 2
    assert result.filter("kept IS NULL OR base_failed AND kept").isEmpty()

    labelled_df = result.join(
        spark.read.parquet(f"{medium_sample}/labels.parquet"), "doc_id"
    )
    passed_df = labelled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rates = dict(passed_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] >= 0.995 and keep_rates[0] <= 0.02


def test_filters_outliers_per_cohort_despite_many_duplicates(spark):
    rng = random.Random(8)
    records = make_records(random_text(rng, 120) for _ in range(60))
    records += [
        (100 + n, random_text(rng, 120).upper(), "en", "telegrams") for n in range(40)
    ]
    # Synthetic text, deliberately corrupted.
    corrupted = random_text(rng, 120).replace(" ", "### ")
    outliers = [
        (200, random_text(rng, 120).upper(), "en", "a"),
        (201, random_text(rng, 120), "en", "telegrams"),
    ]
    outliers += [
        (202, corrupted, "en", "tiny"),
        (203, corrupted, None, None),
        (None, corrupted, "en", "a"),
    ]
    outliers += [(300 + n, corrupted, "en", "a") for n in range(200)]
    valid_edge_cases = [
        record
        for record in edge_case_rows()
        if not reference_statistics(record[1] or "")[-1]
    ]
    docs_df = make_documents_df(spark, records + outliers + edge_case_rows())
    filtered_df = filter_by_quality(docs_df, QualityRules(min_cohort=30))
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "text", "lang", "source"),
        records + valid_edge_cases,
    )


def test_rejects_heavy_line_or_ngram_repetition(spark):
    rng = random.Random(16)
    valid = [random_text(rng, 200) for _ in range(60)]
    short_passage = random_text(rng, 20)
    long_passage = random_text(rng, 47)
    valid.append(f"{short_passage}\n{random_text(rng, 160)}\n{short_passage}")
    # Synthetic texts, deliberately repetitive.
    repetitive = [
        random_text(rng, 200) + "\nonble" * 10,
        f"{long_passage} {random_text(rng, 106)} {long_passage}",
    ]
    verdicts_df = evaluate_quality(
        make_documents_df(spark, make_records(valid + repetitive)),
        QualityRules(min_cohort=30),
    )
    expected = [(n, False, n < len(valid)) for n in range(len(valid + repetitive))]
    assert_rows(verdicts_df.select("doc_id", "base_failed", "kept"), expected)


def test_small_corpus_falls_back_to_fixed_thresholds(spark):
    docs_df = make_documents_df(
        spark,
        make_records(
            [random_text(random.Random(1), 50), random_text(random.Random(1), 49)]
        ),
    )
    verdicts_df = evaluate_quality(docs_df).select("doc_id", "kept", "distance")
    assert_rows(verdicts_df, [(0, True, None), (1, False, None)])
    assert filter_by_quality(make_documents_df(spark, [])).collect() == []


def test_robust_covariance_matches_brute_force_and_recovers_contaminated_normal(spark):
    rng = np.random.default_rng(9)
    covariance = np.array([[400.0, 300.0], [300.0, 900.0]])
    small_cohort = np.vstack(
        [rng.multivariate_normal([0, 0], covariance, 9), rng.normal(400, 50, (3, 2))]
    )
    large_cohort = np.vstack(
        [rng.multivariate_normal([50, 0], covariance, 4000), np.full((200, 2), 900.0)]
    )
    rows = [
        (name, point)
        for name, points in {"few": small_cohort, "many": large_cohort}.items()
        for point in points.tolist()
    ]
    with steps(spark) as materialize:
        points_df = materialize(
            spark.createDataFrame(rows, "cohort string, point array<double>")
        )
        fitted = {
            row.cohort: row
            for row in fit_cohorts(points_df, 2, 0.75, materialize).collect()
        }

    best_subset = min(
        map(np.array, combinations(small_cohort, 9)),
        key=lambda subset: np.linalg.det(np.cov(subset.T)),
    )
    corrected_cov = (
        np.cov(best_subset.T, bias=True)
        * 0.75
        / chi_square_cdf(chi_square_quantile(0.75, 2), 4)
    )
    assert fitted["few"].centre == pytest.approx(best_subset.mean(axis=0))
    assert fitted["few"].precision == pytest.approx(
        np.linalg.inv(corrected_cov + np.eye(2)).ravel()
    )
    assert fitted["many"].centre == pytest.approx([50, 0], abs=2)
    estimated_cov = np.linalg.inv(np.reshape(fitted["many"].precision, (2, 2)))
    assert estimated_cov == pytest.approx(covariance, rel=0.25)


@pytest.mark.parametrize(
    ("degrees", "tabled"), [(1, 5.024), (2, 7.378), (5, 12.833), (6, 14.449)]
)
def test_chi_square_quantiles_match_reference_values(degrees, tabled):
    assert chi_square_quantile(0.975, degrees) == pytest.approx(tabled, abs=1e-3)
