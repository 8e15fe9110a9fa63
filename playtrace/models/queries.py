"""Entry points that run the models with default settings on the tables in a data directory.

Reports and saved models are written under `out`, or a new directory on shared storage by default.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from playtrace.features.activity import active_days
from playtrace.features.churn_table import churn_features
from playtrace.features.habits import action_mix
from playtrace.features.series import daily_counts, filled_series
from playtrace.features.snapshots import latest_arrival_date, weekly_snapshots
from playtrace.models import (
    backtest,
    churn,
    outliers,
    quick_leave,
    segments,
    series,
    survival,
)
from playtrace.operators.decode import filter_timeline_events
from playtrace.sinks.parquet import store
from playtrace.sinks.workspace import new_folder
from playtrace.sources.game_data import GameData


def churn_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return cross-validated churn probabilities from the tilt and activity features."""
    result = churn.cross_validate(_build_feature_table(spark, data_dir))
    return result.reported(out or new_folder(spark, "model"))


def tilt_feature_lift(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return cross-validated churn probabilities with and without the four tilt counts."""
    result = churn.tilt_lift(_build_feature_table(spark, data_dir))
    return result.reported(out or new_folder(spark, "model"))


def score_all_accounts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save the churn model, then reload it and write a risk score for every account."""
    features_df = _build_feature_table(spark, data_dir)
    out = out or new_folder(spark, "model")
    churn.train(features_df).write().overwrite().save(f"{out}/model")
    return store(
        churn.rank_by_risk(features_df, PipelineModel.load(f"{out}/model")),
        f"{out}/scores",
    )


def retention_campaign_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative gains: the churners a campaign reaches with each additional risk decile."""
    return churn.cumulative_gains(
        churn.cross_validate(_build_feature_table(spark, data_dir)).predictions
    )


def churn_backtest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backtest two-week inactivity forecasts using point-in-time data as of each Monday."""
    data = GameData(spark, data_dir)
    snapshots = weekly_snapshots(data.events(), latest_arrival_date(data.log()))
    result = backtest.walk_forward(snapshots, active_days(data.named_events()))
    return result.reported(out or new_folder(spark, "model"))


def churn_risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each account's churn score into feature contributions."""
    features_df = _build_feature_table(spark, data_dir)
    return churn.explain(features_df, churn.train(features_df))


def churn_odds_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's churn odds ratio, holding the other features constant."""
    return churn.odds_ratios(_build_feature_table(spark, data_dir))


def series_churn_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return cross-validated churn probabilities using only the 28-day time series."""
    data = GameData(spark, data_dir)
    series_df = filled_series(daily_counts(filter_timeline_events(data.events())))
    result = series.cross_validate_series(series_df, data.labels())
    return result.reported(out or new_folder(spark, "model"))


def survival_time_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return cross-validated predictions of each account's remaining lifetime in days."""
    labels = GameData(spark, data_dir).labels()
    result = survival.cross_validate_survival(
        _build_feature_table(spark, data_dir), labels
    )
    return result.reported(out or new_folder(spark, "model"))


def quick_leave_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict the probability of a quick leave for each tilt trigger in the last 14 days."""
    result = quick_leave.predict_quick_leaves(GameData(spark, data_dir).events())
    return result.reported(out or new_folder(spark, "model"))


def play_style_segments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cluster accounts into five play styles and write each style's mean action mix."""
    styles = segments.cluster_play_styles(
        action_mix(GameData(spark, data_dir).named_events())
    )
    out = out or new_folder(spark, "model")
    store(styles.mixes, f"{out}/segment_mixes")
    return styles.accounts


def unusual_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier scores based on each account's event rate, active hours and action mix."""
    return outliers.score_outlier_accounts(GameData(spark, data_dir).named_events())


def _build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    data = GameData(spark, data_dir)
    return churn_features(data.events(), data.labels())
