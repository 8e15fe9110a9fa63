"""Play style segmentation: cluster accounts by their action mix."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    expr,
    get,
    lit,
)

from playtrace.concurrency import map_concurrently
from playtrace.names import ACCOUNT, ACTION
from playtrace.sinks.workspace import materialize, materialize_with_metrics


class Segments(NamedTuple):
    """Each account's `segment` and `distance` to its centroid, and each segment's mean mix."""

    accounts: DataFrame
    mixes: DataFrame


def cluster_play_styles(
    mix: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> Segments:
    """Run k-means on the `action_mix` shares and keep the best of `num_runs` seeded runs."""
    # Safe to collect: the set of names is bounded by the action lookup table, not the log size.
    mix, metrics = materialize_with_metrics(
        mix.select(ACCOUNT, ACTION, "share"), collect_set(ACTION).alias("actions")
    )
    actions = sorted(metrics["actions"])
    vectors = materialize(_share_vectors(mix, actions))
    if actions:
        assignments = materialize(_cluster(vectors, num_segments, num_runs))
    else:
        assignments = vectors.withColumn("segment", lit(0))

    mixes = materialize(
        assignments.selectExpr("segment", "posexplode(shares) AS (place, share)")
        .groupBy("segment", "place")
        .agg(avg("share").alias("mean_share"), count("*").alias("account_count"))
    )
    centroids = mixes.groupBy("segment").agg(
        expr("sort_array(collect_list(struct(place, mean_share))).mean_share AS centre")
    )
    squared_diffs = "zip_with(shares, centre, (share, mean) -> pow(share - mean, 2))"
    # Safe to broadcast: there is only one centroid per segment.
    accounts = assignments.join(broadcast(centroids), "segment").selectExpr(
        ACCOUNT,
        "segment",
        f"sqrt(aggregate({squared_diffs}, 0D, (sum, x) -> sum + x)) AS distance",
    )
    action_name = get(lit(actions).cast("array<string>"), col("place")).alias(ACTION)
    return Segments(
        accounts, mixes.select("segment", action_name, "mean_share", "account_count")
    )


def _share_vectors(mix: DataFrame, actions: list[str]) -> DataFrame:
    """Return each account's `shares` as an array in the order of `actions`."""
    action_index = array_position(lit(actions).cast("array<string>"), col(ACTION)) - 1
    shares = [expr(f"sum(if(place = {i}, share, 0))") for i in range(len(actions))]
    vector = array(*shares).cast("array<double>").alias("shares")
    return mix.withColumn("place", action_index).groupBy(ACCOUNT).agg(vector)


def _cluster(vectors: DataFrame, num_segments: int, num_runs: int) -> DataFrame:
    features_df = vectors.withColumn("features", array_to_vector("shares"))
    models = map_concurrently(
        vectors.sparkSession,
        lambda seed: KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-3).fit(
            features_df
        ),
        range(num_runs),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).selectExpr(
        ACCOUNT, "shares", "prediction AS segment"
    )
