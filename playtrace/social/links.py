"""The play graph: accounts are neighbours if they took part in the same duel, band or swap."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from playtrace.names import ACCOUNT
from playtrace.operators.decode import filter_has_account
from playtrace.operators.keys import key_join_condition
from playtrace.sinks.workspace import materialize

# Neighbour aggregation expands links up to this size (parties) into member pairs, and aggregates
# larger links (crowds) as a whole. The threshold affects the query plan, never the result.
MAX_PARTY_SIZE = 32


class PlayGraph:
    """A bipartite graph of accounts and links, stored as memberships. The log is scanned once."""

    def __init__(self, log_df: DataFrame, max_party_size: int = MAX_PARTY_SIZE) -> None:
        self.max_party_size = max_party_size
        self._seen = materialize(
            filter_has_account(log_df).select(ACCOUNT, "link_id").distinct()
        )

    @property
    def accounts(self) -> DataFrame:
        """All accounts in the log, including those without neighbours."""
        return self._seen.select(ACCOUNT).distinct()

    @property
    def members(self) -> DataFrame:
        """Distinct pairs of account and `link_id`, including single-member links."""
        return self._seen.filter("link_id IS NOT NULL")

    @cached_property
    def memberships(self) -> DataFrame:
        """The `members` of links with at least two accounts, along with each link's `size`."""
        link_sizes_df = self.members.groupBy(col("link_id").alias("shared")).agg(
            count("*").alias("size")
        )
        memberships_df = self.members.join(
            link_sizes_df.filter("size > 1"), key_join_condition("link_id", "shared")
        )
        return materialize(memberships_df.drop("shared"))

    @property
    def crowd_memberships(self) -> DataFrame:
        return self.memberships.filter(col("size") > self.max_party_size)

    @cached_property
    def has_crowds(self) -> bool:
        return not self.crowd_memberships.isEmpty()

    @property
    def party_pairs(self) -> DataFrame:
        """All ordered (`source`, `target`) member pairs in each small link, with the link's `size`."""
        small_links_df = self.memberships.filter(col("size") <= self.max_party_size)
        targets_df = small_links_df.select("link_id", col(ACCOUNT).alias("target"))
        return (
            small_links_df.join(targets_df, "link_id")
            .select("size", col(ACCOUNT).alias("source"), "target")
            .filter("source != target")
        )
