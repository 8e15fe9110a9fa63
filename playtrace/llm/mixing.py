"""Mix sources to target weights over a domain/language/source hierarchy.

The token budget is allocated top-down. When a node cannot fill its allocation, the shortfall is
redistributed to its siblings first, and only the remainder goes to its parent's siblings. Each
leaf then samples its documents epoch by epoch, in a seeded order, until it reaches its quota.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    size,
    try_element_at,
    when,
    xxhash64,
)

from playtrace.llm.documents import document_key, to_keyed_rows, text, split_words
from playtrace.llm.prefix_sums import hash_progress, with_prefix_sum
from playtrace.sinks.workspace import Materializer, materialize, steps

LEVELS = ("domain", "lang", "source")
WILDCARD = "*"


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and token budget for a corpus mix.

    `weights` maps paths such as `("web",)` or `("*", "en")` to a node's weight relative to its
    siblings. The matching path with the fewest wildcards takes precedence, then the one listed
    first. Weights default to 1, and 0 excludes a node. `domains` maps each source to its domain.
    The budget is `tokens` if set, otherwise `share` times the corpus token count. No document is
    sampled more than `max_epochs` times, even if that leaves the mix under budget.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            *self.weights.values(),
            self.share,
            self.tokens or 0,
            self.max_epochs - 1,
        )
        if not all(math.isfinite(value) and value >= 0 for value in values):
            raise ValueError(
                "weights and budget cannot be negative, and max_epochs not below 1"
            )
        if not all(
            isinstance(path, tuple) and 0 < len(path) <= len(LEVELS)
            for path in self.weights
        ):
            raise ValueError(f"a weight's path is a tuple that follows {LEVELS}")


class CorpusMix:
    """A corpus sampled according to a `MixConfig`. `n_tokens` defaults to the word count.

    Each leaf samples whole documents and stops at the document boundary closest to its quota. Null
    is treated as a regular language or source. Null texts and null or negative token counts count
    as zero tokens. Rows with the same id and text each count toward the quota and are included or
    excluded together. Empty input produces an empty mix. The texts are scanned twice, and shuffled
    only if there are too many leaves to broadcast.
    """

    def __init__(
        self, docs: DataFrame, config: MixConfig, n_tokens: Column | None = None
    ) -> None:
        self._docs, self._recipe = docs, config
        token_count = size(split_words(text())) if n_tokens is None else n_tokens
        self._sizes = materialize(
            docs.select(
                document_key().alias("key"),
                self._leaf(col("lang"), col("source")),
                greatest(token_count.cast("long"), lit(0)).alias("n_tokens"),
            )
        )
        with steps(docs.sparkSession) as checkpoint:
            leaf_totals = checkpoint(
                self._sizes.groupBy("path").agg(F.sum("n_tokens").alias("stock"))
            )
            quotas = checkpoint(_compute_quotas(leaf_totals, config, checkpoint))
            self._leaves = materialize(
                quotas.join(self._last_draws(quotas), "path", "left")
            )

    def budgets(self) -> DataFrame:
        """Return each leaf's available tokens (`stock`) and allocated tokens (`quota`)."""
        return self._leaves.select(*_level_columns(), "stock", "quota")

    def draws(self) -> DataFrame:
        """Return one row per sampled document and `epoch`; `draw` is the sort key in a leaf's epoch."""
        return self._taken(self._sizes).select(
            "key.doc_id", *_level_columns(), "epoch", "draw", "n_tokens", "quota"
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their columns, once per epoch they are sampled in."""
        keyed_rows = to_keyed_rows(self._docs, document_key())
        rows_with_path = keyed_rows.select(
            "*", self._leaf(col("row.lang"), col("row.source"))
        )
        return self._taken(rows_with_path).select("row.*")

    def _leaf(self, lang: Column, source: Column) -> Column:
        map_args = (lit(name) for pair in self._recipe.domains.items() for name in pair)
        mapped_domain = try_element_at(
            create_map(*map_args).cast("map<string,string>"), source
        )
        domain = coalesce(mapped_domain, lit(self._recipe.default_domain))
        return array(domain, lang, source).alias("path")

    def _draw(self, epoch_col: str) -> Column:
        return xxhash64(lit(self._recipe.seed), epoch_col, "key").alias("draw")

    def _last_draws(self, quotas: DataFrame) -> DataFrame:
        """Return the cutoff `draw` for each leaf's final, partial epoch."""
        tokens_per_draw = (
            self._sizes.join(quotas.filter("rest > 0"), "path")
            .groupBy("path", "rest", self._draw("full_epochs"))
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        running_totals = with_prefix_sum(
            tokens_per_draw,
            col("n_tokens"),
            col("path"),
            ["draw"],
            hash_progress(col("draw")),
        )
        selected_draws = running_totals.filter("2 * before + n_tokens <= 2 * rest")
        return selected_draws.groupBy("path").agg(F.max("draw").alias("last_draw"))

    def _taken(self, df: DataFrame) -> DataFrame:
        return (
            df.join(self._leaves, "path")
            .withColumn("epoch", expr("explode(sequence(0L, full_epochs))"))
            .select("*", self._draw("epoch"))
            .filter("epoch < full_epochs OR draw <= last_draw")
        )


def _level_columns() -> list[Column]:
    return [col("path")[depth].alias(level) for depth, level in enumerate(LEVELS)]


def _compute_quotas(
    leaf_totals: DataFrame, config: MixConfig, checkpoint: Materializer
) -> DataFrame:
    """Aggregate capacities bottom-up, then allocate the budget top-down, with one row per node."""
    nodes = leaf_totals.select(
        "path", (col("stock") * config.max_epochs).alias("capacity")
    )
    levels = []
    for depth in range(len(LEVELS), 0, -1):
        level = nodes.withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": _weight(config, depth)}
        ).filter("weight > 0 AND capacity > 0")
        levels.append(level)
        nodes = level.groupBy(col("parent").alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )

    budget = config.tokens
    if budget is None:
        budget = round(config.share * (leaf_totals.agg(F.sum("stock")).first()[0] or 0))
    quotas = checkpoint(
        _allocate_budget(levels.pop().withColumn("budget", lit(budget)))
    )
    for level in reversed(levels):
        quotas = checkpoint(
            _allocate_budget(level.join(quotas.toDF("parent", "budget"), "parent"))
        )
    return (
        leaf_totals.join(quotas, "path", "left")
        .fillna(0, "quota")
        .selectExpr(
            "*",
            "quota div greatest(stock, 1) AS full_epochs",
            "quota % greatest(stock, 1) AS rest",
        )
    )


def _weight(config: MixConfig, depth: int) -> Column:
    paths = sorted(
        (p for p in config.weights if len(p) == depth), key=lambda p: p.count(WILDCARD)
    )
    weight_exprs = []
    for path in paths:
        matches = lit(True)
        for index, name in enumerate(path):
            if name != WILDCARD:
                matches &= col("path")[index].eqNullSafe(name)
        weight_exprs.append(when(matches, float(config.weights[path])))
    return coalesce(*weight_exprs, lit(1.0))


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each parent's budget by weight, capping each child at its capacity (water-filling).

    Each child gets `min(capacity, level * weight)`, so children saturate in order of capacity per
    unit weight. For any number of saturated children, the level that exhausts the budget has a
    closed form, and the maximum of these levels is the solution. Rounding the running total keeps
    the sum exact.
    """
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(col("capacity") / col("weight"), "path")
    desc_window = parent_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc("path")
    )
    remaining_budget = col("budget") - (
        F.sum("capacity").over(asc_window) - col("capacity")
    )
    allocation = least("capacity", F.max("level").over(parent_window) * col("weight"))
    quota = col("reached") - lag("reached", 1, 0).over(asc_window)
    return (
        children.withColumn(
            "level", remaining_budget / F.sum("weight").over(desc_window)
        )
        .withColumn("share", allocation)
        .withColumn("reached", F.round(F.sum("share").over(asc_window)).cast("long"))
        .select("path", least("capacity", quota).alias("quota"))
    )
