"""Evaluate models on held-out accounts and check their calculations against NumPy."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr, lit

from playtrace import GameData
from playtrace.features.churn_table import CHURN_FEATURES, churn_features
from playtrace.models import churn, queries
from playtrace.models.outliers import score_outlier_accounts
from playtrace.models.quick_leave import predict_quick_leaves, build_trigger_features
from playtrace.models.survival import cross_validate_survival
from playtrace.models.training import with_fold
from playtrace.sinks.workspace import materialize
from tests.made_up import make_event, make_events_df, edge_case_log, write_game_data
from tests.support import assert_rows, run_reference_sql, rows

ACCOUNT = "actor_account_id"


@pytest.fixture(scope="module")
def table(spark, medium_sample):
    data = GameData(spark, medium_sample)
    return materialize(churn_features(data.events(), data.labels()))


def auc(labels: pd.Series, scores: pd.Series) -> float:
    score_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def reported(spark, output_dir: str) -> pd.DataFrame:
    return spark.read.parquet(f"{output_dir}/quality").toPandas()


def test_churn_is_predicted_for_held_out_accounts(spark, medium_sample, table, out):
    scored = queries.churn_model(spark, medium_sample, out).toPandas()
    assert len(scored) == table.where("churn IS NOT NULL").count()
    assert scored.fold.value_counts(normalize=True).between(0.12, 0.28).sum() == 5
    auc_score = auc(scored.churn, scored.churn_probability)
    assert auc_score >= 0.62
    assert scored.churn_probability.mean() == pytest.approx(
        scored.churn.mean(), abs=0.05
    )
    assert reported(spark, out).approx_auc[0] == pytest.approx(auc_score, abs=0.002)


def test_cross_validation_has_no_label_leakage(table):
    flipped_df = with_fold(table).withColumn(
        "churn", expr("if(fold = 0, 1 - churn, churn)")
    )

    def predict_first_fold(labelled_df):
        predictions_df = churn.cross_validate(labelled_df).predictions.where("fold = 0")
        return dict(predictions_df.select(ACCOUNT, "churn_probability").collect())

    assert predict_first_fold(table) == pytest.approx(
        predict_first_fold(flipped_df.drop("fold")), abs=1e-6
    )


def test_auc_gain_from_tilt_features_is_reported(spark, medium_sample, out):
    scored = queries.tilt_feature_lift(spark, medium_sample, out).toPandas()
    base_auc, full_auc = (
        auc(scored.churn, scored[f"{name}_probability"]) for name in ("base", "full")
    )
    assert min(base_auc, full_auc) >= 0.6
    gains = reported(spark, out).set_index("model").auc_gain
    assert gains["full_probability"] == pytest.approx(full_auc - base_auc, abs=0.002)


def test_saved_model_ranks_every_account(spark, medium_sample, table, out):
    scored = queries.score_all_accounts(spark, medium_sample, out).toPandas()
    ranked = scored.sort_values(["churn_probability", ACCOUNT], ascending=[False, True])
    assert list(ranked.risk_rank) == list(range(1, table.count() + 1))
    assert auc(scored.churn, scored.churn_probability) >= 0.65

    explanations = churn.explain(table, PipelineModel.load(f"{out}/model")).toPandas()
    log_odds = (
        explanations.groupby(ACCOUNT).contribution.sum() + explanations.base_log_odds[0]
    )
    probabilities = scored.set_index(ACCOUNT).churn_probability
    assert (1 / (1 + np.exp(-log_odds))).to_dict() == pytest.approx(
        probabilities.to_dict()
    )


def test_campaign_gains_are_cumulative_by_risk_decile(spark, medium_sample, table):
    scored = churn.cross_validate(table).predictions.toPandas()
    ranked = scored.sort_values(["churn_probability", ACCOUNT], ascending=[False, True])
    deciles = ranked.groupby(np.arange(len(ranked)) * 10 // len(ranked) + 1)
    captured_share = deciles.churn.sum().cumsum() / ranked.churn.sum()
    gains = (
        queries.retention_campaign_gains(spark, medium_sample)
        .toPandas()
        .sort_values("band")
    )
    assert list(gains.account_count) == list(deciles.size())
    assert list(gains.captured_share) == pytest.approx(list(captured_share))
    assert list(gains.lift) == pytest.approx(
        list(captured_share / deciles.size().cumsum() * len(ranked))
    )
    assert gains.lift.iloc[0] > 1.3


def test_backtest_predicts_lapses_from_earlier_weeks(spark, medium_sample, out):
    active_days = {
        row[:2]
        for row in rows(run_reference_sql("ranked_dates", medium_sample))
        if row[1]
    }
    snapshots = [
        row[:2]
        for row in rows(run_reference_sql("weekly_feature_snapshots", medium_sample))
    ]
    min_test_cutoff = min(cutoff for _, cutoff in snapshots) + timedelta(14)
    max_test_cutoff = max(day for _, day in active_days) - timedelta(13)
    result_df = queries.churn_backtest(spark, medium_sample, out)
    assert_rows(
        result_df.drop("lapse_probability"),
        [
            (
                account,
                cutoff,
                int(
                    all(
                        (account, cutoff + timedelta(n)) not in active_days
                        for n in range(14)
                    )
                ),
            )
            for account, cutoff in snapshots
            if min_test_cutoff <= cutoff <= max_test_cutoff
        ],
    )
    by_cutoff = result_df.toPandas().groupby("cutoff")
    auc_by_cutoff = {
        cutoff: auc(week.lapsed, week.lapse_probability) for cutoff, week in by_cutoff
    }
    assert np.mean(list(auc_by_cutoff.values())) > 0.65
    assert reported(spark, out).set_index(
        "cutoff"
    ).approx_auc.to_dict() == pytest.approx(auc_by_cutoff, abs=0.005)


def test_explanations_rank_features_by_absolute_contribution(spark, small_sample):
    explanations = queries.churn_risk_explanations(spark, small_sample).toPandas()
    for _, account_rows in explanations.sort_values("impact_rank").groupby(ACCOUNT):
        assert sorted(account_rows.feature) == sorted(CHURN_FEATURES)
        assert account_rows.contribution.abs().is_monotonic_decreasing


def test_odds_ratios_match_l2_regularized_logistic_regression(table):
    features_df = table.withColumn("frequency_months", lit(2))
    complete_cases = features_df.toPandas().dropna()
    log_features = np.log1p(complete_cases[list(CHURN_FEATURES)].astype(float))
    scaled = (log_features - log_features.mean()) / log_features.std()
    x = scaled.assign(frequency_months=0.0, intercept=1.0).to_numpy()
    penalty = np.diag([0.01] * len(CHURN_FEATURES) + [0])
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = (
            x.T @ (p - complete_cases.churn.to_numpy()) / len(x) + penalty @ weights
        )
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + penalty, gradient)
    assert rows(churn.odds_ratios(features_df)) == sorted(
        (name, len(x), pytest.approx(np.exp(weight), rel=0.001))
        for name, weight in zip(CHURN_FEATURES, weights)
    )
    assert churn.odds_ratios(table.where("churn = 1")).isEmpty()


def test_time_series_alone_predicts_churn(spark, medium_sample):
    scored = queries.series_churn_model(spark, medium_sample).toPandas()
    assert (
        len(scored) == run_reference_sql("time_series_arrays", medium_sample).num_rows
    )
    assert auc(scored.churn, scored.churn_probability) > 0.55
    assert scored.churn_probability.mean() == pytest.approx(
        scored.churn.mean(), abs=0.05
    )


def test_tilt_model_outperforms_idle_days_and_activity_baselines_on_large_sample(
    spark, large_sample
):
    data = GameData(spark, large_sample)
    idle_days_df = (
        churn_features(data.events(), data.labels())
        .select(ACCOUNT, "idle_days")
        .fillna(0)
    )
    scored = (
        queries.churn_model(spark, large_sample).join(idle_days_df, ACCOUNT).toPandas()
    )
    assert len(scored) >= 3000
    assert auc(scored.churn, scored.churn_probability) > auc(
        scored.churn, scored.idle_days
    )
    comparison = queries.tilt_feature_lift(spark, large_sample).toPandas()
    assert auc(comparison.churn, comparison.full_probability) > auc(
        comparison.churn, comparison.base_probability
    )


def test_time_series_model_meets_auc_threshold_on_large_sample(spark, large_sample):
    scored = queries.series_churn_model(spark, large_sample).toPandas()
    assert len(scored) >= 3000
    assert auc(scored.churn, scored.churn_probability) >= 0.6


def test_survival_model_meets_concordance_threshold(spark, medium_sample, out):
    scored = queries.survival_time_model(spark, medium_sample, out).toPandas()
    days = scored.days.to_numpy()
    predicted = scored.predicted_days.to_numpy()
    comparable = np.less.outer(days, days) & ~scored.censored.to_numpy()[:, None]
    concordance = (
        1 - np.sign(np.subtract.outer(predicted, predicted))[comparable].mean()
    ) / 2
    assert concordance >= 0.62
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert reported(spark, out).approx_concordance[0] == pytest.approx(
        concordance, abs=0.005
    )


def test_quick_leaves_are_predicted_for_last_two_weeks(spark, medium_sample):
    result_df = queries.quick_leave_model(spark, medium_sample)
    last_day = (
        run_reference_sql("active_accounts", medium_sample)["date"].to_pandas().max()
    )
    triggers = rows(run_reference_sql("followed_triggers", medium_sample))
    assert_rows(
        result_df.drop("leave_probability"),
        [
            (account, trigger_type, time, followed)
            for account, trigger_type, time, _, followed in triggers
            if (last_day - time.date()).days < 14
        ],
    )
    scored = result_df.toPandas()
    assert auc(scored.followed, scored.leave_probability) >= 0.6


def test_trigger_features_ignore_simultaneous_and_future_events(spark):
    past = [
        make_event("a", 0, "SignIn"),
        make_event("a", 5, "Die"),
        make_event("a", 6, "LeaveWorld"),
    ]
    trigger = make_event("a", 100, "Die")
    future = [
        make_event("a", 100, "SignIn"),
        make_event("a", 100, "LeaveWorld"),
        make_event("a", 101, "Die"),
    ]
    features_before, features_after = (
        set(rows(build_trigger_features(make_events_df(spark, log)).drop("followed")))
        for log in ([*past, trigger], [*past, trigger, *future])
    )
    assert features_before < features_after


def test_segments_cluster_around_stored_centroids(spark, medium_sample, out):
    assignments = (
        queries.play_style_segments(spark, medium_sample, out)
        .toPandas()
        .set_index(ACCOUNT)
    )
    action_mix = run_reference_sql("action_mix", medium_sample).to_pandas()
    vectors = action_mix.pivot(
        index=ACCOUNT, columns="logname_en", values="share"
    ).fillna(0)
    assignments = assignments.loc[vectors.index]
    centroids = vectors.groupby(assignments.segment).mean()
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[range(len(distances)), assignments.segment]
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.75 * (
        (vectors - vectors.mean()) ** 2
    ).sum().sum()
    stored_centroids = spark.read.parquet(f"{out}/segment_mixes").toPandas()
    stored_centroids = stored_centroids.pivot(
        index="segment", columns="logname_en", values="mean_share"
    )
    assert stored_centroids.to_numpy() == pytest.approx(centroids.to_numpy())


def test_continuously_active_account_has_highest_outlier_score(spark):
    human_events = [
        row
        for row in edge_case_log(seed=10, size=1200)
        if row["actor_account_id"] != "bot"
    ]
    bot_events = [make_event("bot", 45 * n, "Mine") for n in range(2000)]
    scores = (
        score_outlier_accounts(make_events_df(spark, human_events + bot_events))
        .toPandas()
        .set_index(ACCOUNT)
    )
    assert scores.unusual_score.idxmax() == "bot"
    assert scores.unusual_score["bot"] > 5 > scores.unusual_score.drop("bot").max()


@pytest.mark.parametrize(
    "query",
    [queries.churn_model, queries.survival_time_model, queries.play_style_segments],
)
def test_single_account_without_valid_timestamps_is_scored(spark, tmp_path, query):
    log = [make_event("a", 0, "Mine", time=None)]
    data_dir = write_game_data(tmp_path, action_log=log, churn_labels=[("a", "1", "0")])
    (row,) = query(spark, data_dir).collect()
    assert np.isfinite(row[-1])


def test_churn_probability_defaults_to_half_without_labels(spark, tmp_path):
    data_dir = write_game_data(
        tmp_path, action_log=[make_event("b", 0, "Mine"), make_event("a", 9, "Die")]
    )
    assert_rows(
        queries.score_all_accounts(spark, data_dir),
        [("a", None, 0.5, 1), ("b", None, 0.5, 2)],
    )


def test_survival_model_fits_labels_with_monthly_granularity(
    spark, medium_sample, table
):
    days_sql = "try_cast(regexp_extract(survival_time, '^([0-9]+)[+]?$') AS bigint)"
    binned_time = expr(
        f"concat({days_sql} div 30 * 30, if(endswith(survival_time, '+'), '+', ''))"
    )
    labels_df = (
        GameData(spark, medium_sample).labels().withColumn("survival_time", binned_time)
    )
    assert (
        cross_validate_survival(table, labels_df).quality.first().approx_concordance
        >= 0.62
    )


def test_survival_model_logs_no_fit_when_all_labels_are_censored(spark, table, caplog):
    labels_df = table.select(ACCOUNT, lit("9+").alias("survival_time"))
    predictions_df = cross_validate_survival(table, labels_df).predictions
    assert predictions_df.where("predicted_days < 9").isEmpty()
    assert "no survival fit" in caplog.text


def test_event_with_null_account_does_not_shift_test_period(spark):
    log = [make_event("a", timedelta(days=day), "Die") for day in range(14)]
    log.append(make_event(None, timedelta(days=23), "Mine"))
    assert predict_quick_leaves(make_events_df(spark, log)).predictions.count() == 14
