"""What the models share: feature scaling, logistic fits and cross-validation by account."""

from collections.abc import Callable, Sequence

from pyspark.ml import Model, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, get, lit

from playtrace.concurrency import map_concurrently
from playtrace.names import ACCOUNT

FOLDS = 5

# MLlib adds half of this, times the squared coefficients of the standardised features, to the
# mean loss.
RIDGE = 0.01


def log_scaled(feature: str) -> str:
    """SQL for a feature as the models see it: ln(1 + x), with null as 0.

    Counts and spans have long tails, and a bot would otherwise set the scale for everyone.
    Nothing is learnt from the data here, so nothing leaks from one fold into another.
    """
    return f"log1p(coalesce(double(`{feature}`), 0))"


def with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the vector `features` that MLlib trains on."""
    values = expr(f"array({', '.join(map(log_scaled, features))})")
    return rows.withColumn("features", array_to_vector(values))


def vector_stages(features: Sequence[str]) -> list[Transformer]:
    """`with_vector` as stages that can be saved with a model."""
    scaled = ", ".join(f"{log_scaled(name)} AS `log_{name}`" for name in features)
    return [
        SQLTransformer(statement=f"SELECT *, {scaled} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in features], outputCol="features"
        ),
    ]


def linear_predictor(model: Model, features: Sequence[str]) -> Column:
    """A fitted linear model as a plain expression, so that scoring stays in generated code."""
    terms = zip(model.coefficients, features, strict=True)
    weighted = " + ".join(
        f"{float(weight)!r}D * {log_scaled(name)}" for weight, name in terms
    )
    return expr(weighted) + model.intercept


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def build_logistic_regression(
    label: str, ridge: float = RIDGE, tolerance: float = 1e-5
) -> LogisticRegression:
    return LogisticRegression(
        labelCol=label, regParam=ridge, tol=tolerance, family="binomial"
    )


def fit_probability(
    training: DataFrame, label: str, features: Sequence[str], ridge: float = RIDGE
) -> Column:
    """The probability of label 1 by a logistic fit; even odds if there is nothing to learn from."""
    if training.isEmpty():
        return lit(0.5)
    model = build_logistic_regression(label, ridge).fit(
        with_feature_vector(training, features)
    )
    return sigmoid(linear_predictor(model, features))


def with_fold(rows: DataFrame) -> DataFrame:
    """Add `fold`, which depends on the account id alone and so never changes between runs."""
    return rows.withColumn("fold", expr(f"int(pmod(xxhash64({ACCOUNT}), {FOLDS}))"))


def predict_out_of_fold(rows: DataFrame, fit: Callable[[DataFrame], Column]) -> Column:
    """Each row's prediction by a model fitted on the other folds. The fits run side by side."""
    predictions = map_concurrently(
        rows.sparkSession,
        lambda fold: fit(rows.filter(f"fold != {fold}")),
        range(FOLDS),
    )
    return get(array(*predictions), col("fold"))
