"""Quality filtering: fixed thresholds, then robust outlier detection per language and source."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    posexplode,
    sqrt,
    to_json,
    when,
)

from playtrace.llm.documents import document_key, to_keyed_rows, text
from playtrace.llm.robust_covariance import (
    chi_square_quantile,
    fit_cohorts,
    broadcast_if_small,
    squared_distance,
)
from playtrace.llm.text_statistics import text_statistics
from playtrace.sinks.workspace import Materializer, materialize, steps

# The arcsine transform is bounded, so on its own no amount of repetition would exceed the outlier
# threshold. The penalty factor stays near 1 up to a ratio of one third, which good texts can reach,
# equals 2 at 45% and grows steeply beyond that.
_REPETITION = "asin(sqrt({share})) * (1 + pow({share} / 0.45, 6))"

# Length-independent text features, transformed to be approximately normal. Each maps to its scale,
# the difference that is considered negligible.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.03,
    "asin(sqrt(n_non_letters / word_chars))": 0.04,
    _REPETITION.format(share="n_dup_lines / n_lines"): 0.2,
    _REPETITION.format(share="n_repeat_words / n_words"): 0.15,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base quality checks and outlier detection.

    A text fails the base checks if it has fewer than `min_words` words or more than
    `max_repeat_percent` percent repeated words. The rest are compared with the densest `coverage`
    fraction of their cohort and rejected if their tail probability under a normal distribution is
    below `significance`. The default is tiny because good texts have heavier tails. The cohort is
    the (language, source) pair if it has at least `min_cohort` distinct texts, falling back to the
    language and then to the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    coverage: float = 0.75
    significance: float = 1e-12
    min_cohort: int = 100

    def __post_init__(self) -> None:
        if not (
            self.min_words >= 1
            and 0.5 <= self.coverage < 1
            and 0 < self.significance < 1
        ):
            raise ValueError(
                "need min_words >= 1, coverage in [0.5, 1), significance in (0, 1)"
            )

    @property
    def max_distance(self) -> float:
        return math.sqrt(chi_square_quantile(1 - self.significance, len(FEATURES)))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `text_statistics`, `base_failed`, `kept`, `cohort` and `distance` per row.

    `distance` is the Mahalanobis distance from the cohort's minimum covariance determinant
    estimate. It is null if the text fails the base checks, as null and empty texts do, or if even
    the whole corpus is too small to form a cohort; only the base checks apply in that case. Null is
    treated as a regular language or source. Texts with identical statistics are deduplicated before
    fitting so that copies cannot bias the estimate, but every row is evaluated, including rows with
    null ids. Empty input produces an empty result.
    """
    return _score_documents(docs, rules).select("key.doc_id", "*").drop("key")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving duplicates and all columns."""
    rejected = (
        _score_documents(docs, rules)
        .filter("NOT kept")
        .select(col("key").alias("rejected"))
    )
    keys_match = col("key").eqNullSafe(col("rejected"))
    return (
        to_keyed_rows(docs, _key())
        .join(rejected.distinct(), keys_match, "left_anti")
        .select("row.*")
    )


def _cohorts() -> Column:
    """Return the cohorts a row belongs to, from most to least specific."""
    path = array("lang", "source").cast("array<string>")
    return array(*(to_json(F.slice(path, 1, depth)) for depth in (2, 1, 0)))


def _key() -> Column:
    return document_key(_cohorts())


def _score_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    base_failed = F.expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    features = when(
        ~base_failed, array(*(F.expr(expr) / scale for expr, scale in FEATURES.items()))
    )
    statistics = inline(array(text_statistics(text())))
    with steps(docs.sparkSession) as checkpoint:
        doc_stats = checkpoint(
            docs.select(
                _key().alias("key"), _cohorts().alias("cohorts"), statistics
            ).withColumns(
                {
                    "base_failed": base_failed,
                    "own": col("cohorts")[0],
                    "point": features,
                }
            )
        )
        estimates = checkpoint(
            _fit_cohort_estimates(
                doc_stats.filter("NOT base_failed"), rules, checkpoint
            )
        )
        is_outlier = coalesce(col("distance") > rules.max_distance, lit(False))
        return materialize(
            doc_stats.join(
                broadcast_if_small(estimates, estimates.count(), len(FEATURES)),
                "own",
                "left",
            )
            .withColumn("distance", sqrt(squared_distance(len(FEATURES))))
            .select(
                *doc_stats.drop("cohorts", "own", "point").columns,
                (~col("base_failed") & ~is_outlier).alias("kept"),
                "cohort",
                "distance",
            )
        )


def _fit_cohort_estimates(
    doc_stats: DataFrame, rules: QualityRules, checkpoint: Materializer
) -> DataFrame:
    """Fit the most specific `cohort` of sufficient size for each language and source (`own`)."""
    distinct_points = checkpoint(doc_stats.select("cohorts", "point").distinct())
    memberships = distinct_points.select(
        col("cohorts")[0].alias("own"),
        posexplode("cohorts").alias("width", "cohort"),
        "point",
    )
    counts = memberships.groupBy("own", "width", "cohort").count()
    cohort_sizes = counts.groupBy(col("cohort").alias("large")).agg(
        F.sum("count").alias("size")
    )
    assignments = checkpoint(
        counts.join(
            cohort_sizes.filter(col("size") >= rules.min_cohort),
            F.expr("cohort <=> large"),
        )
        .groupBy("own")
        .agg(min_by("cohort", "width").alias("cohort"))
    )
    cohorts_to_fit = assignments.select(col("cohort").alias("needed")).distinct()
    points = memberships.join(cohorts_to_fit, F.expr("cohort <=> needed")).select(
        "cohort", "point"
    )
    return assignments.join(
        fit_cohorts(checkpoint(points), len(FEATURES), rules.coverage, checkpoint),
        "cohort",
    )
