"""Predict, at the time of a trigger event, whether a player will leave within the tilt window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, isnotnull, when

from playtrace.features.tilt import distinct_role_timestamps, with_followed
from playtrace.functions.clock import HOUR, MINUTE, SECOND, utc_date
from playtrace.models.evaluation import EvaluationResult, evaluate_classifier
from playtrace.models.training import fit_probability
from playtrace.names import ACCOUNT
from playtrace.operators.decode import filter_timeline_events
from playtrace.operators.timeline import look_back, with_running_totals
from playtrace.operators.totals import Total
from playtrace.rules import OUTCOME, SIGN_IN_EVENT, TILT, TiltRule
from playtrace.sinks.workspace import materialize

# Pseudo-counts for smoothing each account's tilt rate, so new accounts start at an average rate.
_PRIOR_TILTS, _PRIOR_TRIGGERS = 1, 8

_TRIGGER_KEY_COLUMNS = (ACCOUNT, "kind", "micros", "followed")


def build_trigger_features(events: DataFrame, rule: TiltRule = TILT) -> DataFrame:
    """Return each distinct trigger with point-in-time features and whether a leave `followed`."""
    role_events = distinct_role_timestamps(events, [*rule.roles, SIGN_IN_EVENT])
    kind, micros = col("kind"), col("micros")
    is_trigger = kind.isin(rule.kinds)
    is_leave = kind == OUTCOME

    lookback_df = look_back(role_events, {"provoked": is_trigger}, rule.reach)
    history = with_running_totals(
        materialize(with_followed(lookback_df, is_leave, rule)),
        [
            Total("triggers", F.sum, is_trigger.cast("bigint")),
            Total("tilts", F.sum, (is_leave & isnotnull("provoked")).cast("bigint")),
            Total("last_trigger", F.max, when(is_trigger, micros)),
            Total("last_sign_in", F.max, when(kind == SIGN_IN_EVENT.name, micros)),
        ],
        strict=True,
    )
    return (
        history.filter(is_trigger)
        .fillna(0, ["triggers", "tilts"])
        .withColumns({f"is_{name}": (kind == name).cast("int") for name in rule.kinds})
        .selectExpr(
            *_TRIGGER_KEY_COLUMNS,
            *(f"`is_{name}`" for name in rule.kinds),
            "triggers",
            f"100 * (tilts + {_PRIOR_TILTS}) / (triggers + {_PRIOR_TRIGGERS}) AS tilt_percent",
            "int(last_trigger > last_sign_in) AS repeat_in_visit",
            f"least(micros - last_trigger, {HOUR}) / {SECOND} AS seconds_since_trigger",
            f"least(micros - last_sign_in, {HOUR}) / {MINUTE} AS minutes_since_sign_in",
        )
    )


def predict_quick_leaves(
    events: DataFrame, rule: TiltRule = TILT, test_days: int = 14
) -> EvaluationResult:
    """Predict `leave_probability` for triggers in the last `test_days`; train on earlier days."""
    triggers = build_trigger_features(events, rule)
    feature_cols = [
        column for column in triggers.columns if column not in _TRIGGER_KEY_COLUMNS
    ]
    max_date = filter_timeline_events(events).agg(F.max("date")).scalar()
    is_test = datediff(max_date, utc_date("micros")) < test_days
    examples = materialize(triggers.withColumn("is_test", is_test))
    train_df = examples.filter("NOT is_test").selectExpr("*", "int(followed) AS label")
    predictions = examples.filter("is_test").select(
        ACCOUNT,
        "kind",
        expr("timestamp_micros(micros) AS trigger_time"),
        "followed",
        fit_probability(train_df, "label", feature_cols).alias("leave_probability"),
    )
    return EvaluationResult(
        predictions, evaluate_classifier(predictions, "followed", "leave_probability")
    )
