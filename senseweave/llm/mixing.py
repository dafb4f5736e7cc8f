"""Mix sources to target weights using only built-in DataFrame functions.

Each source's documents are ordered by a seeded hash. The mix takes as many full epochs of the
source as fit in its word budget, then samples in hash order until the budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from senseweave.llm.keys import with_prefix_sums
from senseweave.llm.texts import SPACE, WORD, word_count
from senseweave.primitives.joins import lookup
from senseweave.sources.storage import checkpoint


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0))


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.array(*map(F.lit, weights)), source_idx % len(weights))


class SourceMix:
    """A mix of ``documents`` in which ``weight`` sets each ``source``'s share of the words.

    The target size is ``scale`` times the input word count. Each source is capped at ``max_epochs``
    times its own word count; any shortfall is redistributed to the other sources by weight.

    A null source is treated as its own source. Null and empty texts have no words and are never
    sampled. Duplicate rows and rows with a null id all count. Rows with the same id and text share
    a sort key; at the cutoff they split the remaining budget evenly, rounded down. Empty input
    produces an empty mix. The result is deterministic for a ``seed``, regardless of partitioning.
    """

    def __init__(
        self,
        documents: DataFrame,
        weight: Column,
        scale: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> None:
        self._documents = documents
        self._key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")
        self._sizes = checkpoint(
            documents.select("doc_id", "source", self._key, word_count().alias("size"))
        )
        budgets = checkpoint(
            _compute_source_budgets(self._sizes, weight, scale, max_epochs)
        )
        self.sources = _with_epoch_cutoffs(budgets, self._sizes)

    def shares(self) -> DataFrame:
        """Return each row's ``size`` and words ``taken``, with its source's size and ``target``."""
        with_budgets = lookup(self._sizes, self.sources, ["source"], ["key"])
        sampled_words = _full_copy_count() * F.col("size") + _partial_copy_words()
        return with_budgets.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )

    def documents(self, **derived_columns: Callable[[Column], Column]) -> DataFrame:
        """Return the mixed corpus with the input columns, one row per sampled document copy.

        The document at each source's cutoff is truncated to the remaining word budget, and its
        ``derived_columns`` are recomputed from the truncated text.
        """
        non_empty = self._documents.filter(F.col("text").rlike(WORD))
        keyed = non_empty.select(F.struct("*").alias("row"), "source", self._key)
        with_budgets = lookup(keyed, self.sources, ["source"], ["key"])
        prefix_pattern = f"^(?:[{SPACE}]*+{WORD}+){{%d}}+(?:[{SPACE}]++$)?"
        text = F.regexp_substr(
            "row.text", F.format_string(prefix_pattern, _partial_copy_words())
        )
        partial = F.col("row").withField("text", text)
        for name, derive in derived_columns.items():
            partial = partial.withField(
                name, derive(text).cast(non_empty.schema[name].dataType)
            )
        full = F.array_repeat("row", _full_copy_count().cast("int"))
        copies = F.when(
            _partial_copy_words() > 0, F.concat(full, F.array(partial))
        ).otherwise(full)
        return with_budgets.select(F.inline(copies))


def _full_copy_count() -> Column:
    return F.expr("epochs + if(key < cut_key, 1, 0)")


def _partial_copy_words() -> Column:
    return F.expr("if(key = cut_key, cut_words, 0)")


def _compute_source_budgets(
    sizes: DataFrame, weight: Column, scale: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count, split into full ``epochs`` and a ``remainder``.

    Uses water-filling: sources reach their caps in order of size-to-weight ratio. Assuming a prefix
    of them is capped gives a lower bound on words per unit of weight; the highest bound is exact.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    cap = F.col("source_size") * max_epochs
    ratio = F.try_divide("source_size", "weight")
    by_ratio = Window.orderBy(ratio.asc_nulls_last(), "source")
    preceding = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    remaining = Window.orderBy(ratio.desc_nulls_first(), F.desc("source"))
    unbounded = by_ratio.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(unbounded) * scale - F.zeroifnull(
        F.sum(cap).over(preceding)
    )
    bounds = weighted.withColumn(
        "level", F.try_divide(budget, F.sum("weight").over(remaining))
    )
    target = F.least(
        cap, F.zeroifnull(F.max("level").over(unbounded)) * F.col("weight")
    )
    return bounds.select("source", "source_size", target.alias("target")).selectExpr(
        "*",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS remainder",
    )


def _with_epoch_cutoffs(budgets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add each source's partial-epoch cutoff key and the words to take per row at that key."""
    by_key = sizes.groupBy("source", "key").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    prefix_sums = with_prefix_sums(by_key, "source", F.col("size"))
    cutoffs = (
        lookup(prefix_sums, budgets, ["source"], ["key"])
        .filter("before < remainder AND remainder <= before + size")
        .selectExpr(
            "source AS of", "key AS cut_key", "(remainder - before) div n AS cut_words"
        )
    )
    return checkpoint(budgets.join(cutoffs, F.expr("source <=> of"), "left").drop("of"))
