"""Sample sources to target weights by allocating a token budget hierarchically."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rightsledger.llm.documents import (
    KEY,
    WHITESPACE_CHARS,
    nest_rows,
    unnest_rows,
    text_or_empty,
    working_tables,
)
from rightsledger.operators.keyed import lookup
from rightsledger.runtime import materialize

ANY = "*"


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and token budget for a hierarchy of domains, languages and sources.

    ``weights`` maps a node's path from the root to its weight relative to its siblings, e.g.
    ``{("web",): 3, (ANY, "en"): 2, ("web", "en", "forums"): 0}``. The path with the fewest ``ANY``
    wildcards takes precedence, and unmatched nodes use ``default_weight``. A weight of 0 excludes
    a node and its descendants.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count.
    Each leaf is capped at ``max_epochs`` times its own token count.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    default_weight: float = 1.0
    seed: int = 0

    def __post_init__(self):
        amounts = [self.total_tokens or 0, self.corpus_share, self.default_weight]
        if self.max_epochs < 1 or min(*amounts, *self.weights.values()) < 0:
            raise ValueError(
                "Weights and budgets can't be negative, and one epoch is the least."
            )

    def weight_at(self, path: Column, depth: int) -> Column:
        """Return the weight of the node identified by the first ``depth`` elements of ``path``."""
        cases = []
        for pattern in sorted(self.weights, key=lambda pattern: pattern.count(ANY)):
            if len(pattern) == depth:
                is_match = lit(True)
                for level, name in enumerate(pattern):
                    is_match &= (
                        lit(True) if name == ANY else path[level].eqNullSafe(name)
                    )
                cases.append(when(is_match, float(self.weights[pattern])))
        return coalesce(*cases, lit(float(self.default_weight)))


def mix(
    docs: DataFrame,
    config: MixConfig,
    levels: Sequence[str | Column] = ("domain", "lang", "source"),
    tokens: Column | None = None,
) -> DataFrame:
    """Sample documents so that token counts across the ``levels`` hierarchy follow ``config``.

    Each leaf is repeated for as many full epochs as its budget allows. The remainder is filled
    from one more epoch, shuffled by seed and epoch number, up to and including the document that
    exhausts the budget. ``tokens`` defaults to the word count plus one end-of-document token.

    Returns each sampled row once per ``epoch`` (zero-based), with its ``n_tokens``. A null level
    value is a regular node. Null text is treated as empty, and null or negative ``tokens`` as 0.
    Duplicate rows each count toward the budget and are included or excluded together. The result
    is independent of input partitioning. See :mod:`documents` for the handling of null ids, extra
    columns and empty tables.
    """
    if any(not 0 < len(pattern) <= len(levels) for pattern in config.weights):
        raise ValueError(f"Each weight needs a path of 1 to {len(levels)} names.")
    if tokens is None:
        tokens = regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+")) + 1
    level_cols = [
        (col(level) if isinstance(level, str) else level).cast("string")
        for level in levels
    ]
    tokens = greatest(tokens, lit(0)).cast("long")
    rows = nest_rows(docs, array(*level_cols).alias("path"), tokens.alias("tokens"))
    # Pseudorandom sort key that orders documents within their leaf's final, partial epoch.
    sort_key = shiftrightunsigned(xxhash64(lit(config.seed), "whole_epochs", *KEY), 1)

    with working_tables(docs.sparkSession) as materialize_temp:
        doc_sizes = materialize_temp(rows.drop("row"))
        leaves = materialize_temp(
            doc_sizes.groupBy("path").agg(
                F.sum("tokens").alias("supply"), count("*").alias("n_rows")
            )
        )
        plan = materialize_temp(
            leaves.join(
                allocate_leaf_budgets(leaves, config, len(levels)), "path"
            ).selectExpr(
                "path",
                "n_rows",
                "budget DIV supply AS whole_epochs",
                "budget % supply AS wanted",
            )
        )
        candidates = lookup(doc_sizes, plan, ["path"], "inner").withColumn(
            "turn", sort_key
        )
        quotas = materialize(
            plan.select("path", "whole_epochs").join(
                _find_sampling_cutoffs(candidates), "path", "left"
            )
        )

    n_epochs = col("whole_epochs") + when(sort_key <= col("last_turn"), 1).otherwise(0)
    sampled = lookup(rows, quotas, ["path"], "inner").filter(n_epochs > 0)
    sampled = sampled.withColumn(
        "epoch", explode(sequence(lit(0), (n_epochs - 1).cast("int")))
    )
    return unnest_rows(sampled, n_tokens=col("tokens"), epoch=col("epoch"))


def allocate_leaf_budgets(
    leaves: DataFrame, config: MixConfig, depth: int
) -> DataFrame:
    """Allocate a token ``budget`` to each eligible leaf (``path``, ``supply``).

    A node's capacity is the total capacity of its leaves. A child's shortfall is therefore
    redistributed to its siblings first, and only the shortfall of the whole subtree goes to the
    parent's siblings.
    """
    path = col("path")
    eligible = leaves.filter("supply > 0")
    for level in range(1, depth + 1):
        eligible = eligible.filter(config.weight_at(path, level) > 0)

    total = coalesce(
        lit(config.total_tokens), F.round(F.sum("supply") * config.corpus_share)
    )
    budgets = leaves.groupBy(F.slice(path, 1, 0).alias("path")).agg(
        total.alias("budget")
    )
    for level in range(1, depth + 1):
        nodes = (
            eligible.groupBy(F.slice(path, 1, level).alias("path"))
            .agg((F.sum("supply") * config.max_epochs).alias("capacity"))
            .withColumn("weight", config.weight_at(path, level))
            .withColumn("parent", F.slice(path, 1, level - 1))
        )
        budgets = _allocate_sibling_budgets(
            nodes.join(budgets.toDF("parent", "to_share"), "parent")
        )
    return budgets


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: proportional to weight, capped at capacity."""
    siblings = Window.partitionBy("parent")
    order = [col("capacity") / col("weight"), col("path")]
    asc_window = siblings.orderBy(*order)
    desc_window = siblings.orderBy(*map(desc, order))
    remaining = col("to_share") - F.sum("capacity").over(asc_window) + col("capacity")
    share = least("capacity", col("weight") * F.max("per_weight").over(siblings))
    return (
        nodes.withColumn("per_weight", remaining / F.sum("weight").over(desc_window))
        .withColumn("share", share)
        .withColumn("shared", F.round(F.sum("share").over(asc_window)).cast("long"))
        .select(
            "path",
            (col("shared") - lag("shared", 1, 0).over(asc_window)).alias("budget"),
        )
    )


def _find_sampling_cutoffs(df: DataFrame) -> DataFrame:
    """Find the sort key (``turn``) at which each leaf's cumulative tokens reach ``wanted``.

    A leaf of n rows is bucketed into sqrt(n) key ranges. The range totals locate the cutoff, and
    only that range is searched, so no task sorts more than about sqrt(n) rows of a leaf.
    """
    df = df.withColumn("range", expr(f"turn DIV ({2**63 - 1} DIV ceil(sqrt(n_rows)))"))
    cutoff_range = lookup(
        df.drop("wanted"), _find_cutoff_step(df, "range"), ["path", "range"], "inner"
    )
    return _find_cutoff_step(cutoff_range, "turn").selectExpr(
        "path", "turn AS last_turn"
    )


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """Find the ``step_col`` value at which each leaf's cumulative tokens reach ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from that step.
    """
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(step_col)
    ) - col("tokens")
    return (
        df.groupBy("path", "wanted", step_col)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("wanted", col("wanted") - prior_tokens)
        .filter("wanted BETWEEN 1 AND tokens")
        .drop("tokens")
    )
