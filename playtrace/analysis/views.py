"""SQL views over the consolidated events and labels, for ad hoc analysis."""

from pyspark.sql import DataFrame

EVENTS_VIEW = "full_data"
LABELS_VIEW = "labels"

# Pre-aggregate events per account so that a high-volume account does not skew the join.
ACTIONS_BY_CHURN = """
WITH per_account AS (
    SELECT actor_account_id, logname_en, count(*) AS events, count(code) AS decoded
    FROM full_data
    GROUP BY actor_account_id, logname_en
)
SELECT logname_en, churn_yn,
       sum(events) AS event_count, sum(decoded) AS decoded_count, count(*) AS account_count
FROM per_account
JOIN (SELECT DISTINCT actor_account_id, churn_yn FROM labels) USING (actor_account_id)
GROUP BY logname_en, churn_yn
"""


def register_views(consolidated_events: DataFrame, labels: DataFrame) -> None:
    """Register the events and labels as the temporary views `full_data` and `labels`."""
    consolidated_events.createOrReplaceTempView(EVENTS_VIEW)
    labels.createOrReplaceTempView(LABELS_VIEW)
