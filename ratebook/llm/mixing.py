"""Sample a weighted mixture of sources using hierarchical token budgets.

The token budget is allocated top-down over a tree of domains, languages and sources. Each node
splits its budget among its children by weight. If a child cannot fill its share within
`max_epochs`, the excess is redistributed to its siblings. Only the amount that exceeds their
combined capacity is redistributed to the parent's siblings.

Each epoch is a seeded random permutation of a leaf's documents. The leaf's sample is the prefix of
its concatenated epochs that fills its budget. Only the cutoff of that prefix has to be computed,
which takes two small aggregations. No leaf is ever sorted or collected into a single task,
regardless of its size.

A null language or source forms its own node with the default weight. Documents with no tokens are
never sampled. Rows with the same id and text are counted separately and share the same position in
every epoch.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.columns import text_or_empty, split_words
from ratebook.operators.joins import skew_aware_join
from ratebook.sources.scratch import materialize, materialize_steps

Weights = Mapping[str | tuple[str, ...], float]

_PATH_SEPARATOR = "\x1f"


@dataclass(frozen=True)
class MixtureConfig:
    """Target data mixture. Weights are relative among siblings; a weight of 0 excludes a node.

    Weights are keyed by name or by a full path such as `("web", "en")`. Paths take precedence.

    Attributes:
        source_domains: Mapping from source to domain. Unmapped sources use `default_domain`.
        total_tokens: Total token budget. If None, the corpus token count is used.
        max_epochs: Maximum number of times a document may be sampled.
    """

    source_domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "general"
    domain_weights: Weights = field(default_factory=dict)
    language_weights: Weights = field(default_factory=dict)
    source_weights: Weights = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [weight for level in self.levels for weight in level.values()]
        if (
            min(
                self.default_weight,
                self.total_tokens or 0,
                self.max_epochs - 1,
                *weights
            )
            < 0
        ):
            raise ValueError(
                "a recipe needs an epoch, and no negative weight or budget"
            )

    @property
    def levels(self) -> tuple[Weights, ...]:
        """The weights for each level of the hierarchy, from top to bottom."""
        return self.domain_weights, self.language_weights, self.source_weights


def mix(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch. `docs` must also have `lang` and `source`.

    Adds or replaces these columns: `domain`; `epoch`, zero-based; `draw`, the sort key within an
    epoch; `n_tokens`; and `tokens_used`, which is less than `n_tokens` only when a leaf's cutoff
    falls inside a document. Rows tied at the cutoff split the remaining tokens equally, rounded
    down. Apart from that rounding, every leaf supplies exactly its budget.

    Args:
        n_tokens: Token count per row, defaulting to the word count. Null and negative values are
            treated as 0.
    """
    token_count = F.size(split_words(text_or_empty())) if n_tokens is None else n_tokens
    domain = _map_lookup(config.source_domains, F.col("source"))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.array(
            F.coalesce(domain, F.lit(config.default_domain)), "lang", "source"
        ).alias("leaf"),
        F.xxhash64("doc_id", "text").alias("identity"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("tokens"),
    )

    def build_cutoffs() -> DataFrame:
        doc_sizes = materialize(rows.drop("row"), "sizes")
        leaves = doc_sizes.groupBy("leaf").agg(
            F.sum("tokens").alias("supply"), F.count("*").alias("docs")
        )
        budgets = materialize(
            allocate_token_budgets(materialize(leaves, "leaves"), config), "budgets"
        )
        return _with_sampling_cutoffs(
            budgets.filter(F.col("budget") > 0), doc_sizes, config
        )

    cutoffs = materialize_steps(docs.sparkSession, build_cutoffs, "mix")
    doc_epochs = skew_aware_join(rows, cutoffs, ["leaf"]).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "last_epoch"))
    )
    draw = _sampling_hash(config, "epoch")
    before_cutoff = (F.col("epoch") < F.col("last_epoch")) | (draw < F.col("last_draw"))
    tokens_used = F.when(before_cutoff, F.col("tokens")).when(
        draw == F.col("last_draw"), F.col("last_tokens")
    )
    new_cols = {
        "domain": F.col("leaf")[0],
        "epoch": F.col("epoch"),
        "draw": draw,
        "n_tokens": F.col("tokens"),
        "tokens_used": tokens_used,
    }
    input_cols = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in new_cols
    }
    output_cols = (
        column.alias(name) for name, column in (input_cols | new_cols).items()
    )
    return doc_epochs.filter(tokens_used > 0).select(*output_cols)


def allocate_token_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token `budget` column to `leaves`.

    Each row needs `leaf`, an array of domain, language and source, and `supply`, its token count.
    """
    total_tokens = config.total_tokens
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("supply")).first()[0] or 0
    depths = range(1, len(config.levels) + 1)
    is_included = F.least(*(_ancestor_weight(config, depth) for depth in depths)) > 0
    capacity = F.when(is_included, F.col("supply") * config.max_epochs).otherwise(0)

    budgets = None
    for depth in depths:
        nodes = leaves.groupBy(
            F.slice("leaf", 1, depth).alias("node"),
            F.slice("leaf", 1, depth - 1).alias("parent"),
            _ancestor_weight(config, depth).alias("weight"),
        ).agg(F.sum(capacity).alias("capacity"))
        if budgets is None:
            with_parent_budget = nodes.withColumn("funds", F.lit(total_tokens))
        else:
            with_parent_budget = nodes.join(budgets.toDF("parent", "funds"), "parent")
        budgets = _split_budget_among_siblings(
            with_parent_budget.filter(F.col("capacity") > 0)
        )
    return leaves.join(budgets.toDF("leaf", "budget"), "leaf", "left").fillna(
        {"budget": 0}
    )


def _split_budget_among_siblings(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: equal tokens per unit weight, up to capacity.

    Siblings are sorted in the order they saturate. Each one yields a candidate water level that
    assumes all preceding siblings are saturated, and the maximum is the true level. Rounding the
    cumulative sums rather than the individual shares preserves the total.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        F.col("capacity") / F.col("weight"), "node"
    )
    running_window = sibling_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(col_name: str) -> Column:
        return F.sum(col_name).over(running_window) - F.col(col_name)

    remaining_weight = F.greatest(
        F.sum("weight").over(full_window) - sum_preceding("weight"), "weight"
    )
    water_level = (F.col("funds") - sum_preceding("capacity")) / remaining_weight
    exact_budget = F.least(
        "capacity", F.col("weight") * F.max("level").over(full_window)
    )
    rounded_budget = F.col("reached") - F.lag("reached", 1, 0).over(sibling_window)
    return (
        nodes.withColumn("level", water_level)
        .withColumn("ideal", exact_budget)
        .withColumn(
            "reached", F.round(F.sum("ideal").over(running_window)).cast("long")
        )
        .select("node", F.least("capacity", rounded_budget))
    )


def _with_sampling_cutoffs(
    budgets: DataFrame, doc_sizes: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return each leaf's cutoff: `last_epoch`, `last_draw` and `last_tokens` per row at that draw.

    The draws of n documents are bucketed into about sqrt(n) ranges. The first pass finds the bucket
    where the budget is exhausted, and the second finds the exact draw within that bucket.
    """
    last_epoch = F.expr("(budget - 1) div supply").cast("int")
    remainder = F.col("budget") - last_epoch * F.col("supply")
    targets = budgets.select(
        "leaf", "docs", last_epoch.alias("last_epoch"), remainder.alias("wanted")
    )
    draws = (
        skew_aware_join(doc_sizes, targets, ["leaf"])
        .withColumn("draw", _sampling_hash(config, "last_epoch"))
        .withColumn("range", F.floor(F.col("draw") / 2.0**64 * F.sqrt("docs")))
    )
    cutoff_buckets = _find_budget_cutoff(draws, "range").select(
        "leaf", "range", "wanted"
    )
    candidates = skew_aware_join(
        draws.drop("wanted"), materialize(cutoff_buckets, "ranges"), ["leaf", "range"]
    )
    return _find_budget_cutoff(candidates, "draw").selectExpr(
        "leaf", "last_epoch", "draw AS last_draw", "wanted div sharers AS last_tokens"
    )


def _find_budget_cutoff(draws: DataFrame, order_col: str) -> DataFrame:
    """Return, per leaf, the `order_col` value at which the cumulative token count reaches `wanted`.

    In the result, `wanted` is the number of tokens still needed from the rows with that value.
    """
    totals = draws.groupBy("leaf", "last_epoch", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("sharers")
    )
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("tokens")
    remaining = totals.withColumn("wanted", F.col("wanted") - prior_tokens)
    return remaining.filter(F.col("wanted").between(1, F.col("tokens")))


def _sampling_hash(config: MixtureConfig, epoch_col: str) -> Column:
    return F.xxhash64(F.lit(config.seed), epoch_col, "identity", "tokens")


def _ancestor_weight(config: MixtureConfig, depth: int) -> Column:
    """Return the weight of the leaf's ancestor at `depth`, where depth 1 is the domain."""
    weights = {key: float(weight) for key, weight in config.levels[depth - 1].items()}
    by_name = {key: weight for key, weight in weights.items() if isinstance(key, str)}
    by_path = {
        _PATH_SEPARATOR.join(key): weights[key] for key in weights if key not in by_name
    }
    return F.coalesce(
        _map_lookup(by_path, F.array_join(F.slice("leaf", 1, depth), _PATH_SEPARATOR)),
        _map_lookup(by_name, F.col("leaf")[depth - 1]),
        F.lit(float(config.default_weight)),
    )


def _map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    if not mapping:
        return F.lit(None)
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.try_element_at(map_col, key)
