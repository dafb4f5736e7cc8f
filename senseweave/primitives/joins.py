"""Joins that guard against hot keys and against oversized broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from senseweave.sources.storage import checkpoint

NUM_SALTS = 1024
BROADCAST_SETTING = "spark.senseweave.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024**2
# Half the number of rows Spark buffers for a window before it allocates an external sorter.
CROWDED_ROWS = 2048
SAMPLE_EVERY = 256
MAX_CROWDED_GROUPS = 16_384


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add a group's aggregates to each of its rows, without shuffling the group to a single task.

    Rows are salted by ``salt_cols``, and each aggregate is replicated only to the salts present in
    its group, so a single-row group needs one copy. Null keys form a group like any other.
    ``rows`` is read twice.
    """
    salted = _add_salt(rows, keys, salt_cols)
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return _join_replicated_groups(salted, _salts_by_group(salted, *agg_exprs), "inner")


def salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a large ``table`` with few rows per key, salted as in :func:`with_group_totals`."""
    salted = _add_salt(rows, keys, salt_cols)
    lookup_df = table.withColumn("_group", F.struct(*keys)).drop(*keys)
    return _join_replicated_groups(
        salted, _salts_by_group(salted).join(lookup_df, "_group"), "left"
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join ``table`` by broadcast if it is small enough, otherwise by :func:`salted_lookup`."""
    checkpointed, can_broadcast = _checkpoint_and_check_size(table, None)
    if not can_broadcast:
        return salted_lookup(rows, checkpointed, keys, salt_cols)
    lookup_df = F.broadcast(
        checkpointed.withColumn("_group", F.struct(*keys)).drop(*keys)
    )
    return (
        rows.withColumn("_group", F.struct(*keys))
        .join(lookup_df, "_group", "left")
        .drop("_group")
    )


def checkpoint_for_lookup(rows: DataFrame, limit: int | None = None) -> DataFrame:
    """Checkpoint a join's lookup side, and add a broadcast hint if its size is within ``limit``.

    ``limit`` is in bytes and defaults to the ``spark.senseweave.broadcastBytes`` setting.
    """
    checkpointed, can_broadcast = _checkpoint_and_check_size(rows, limit)
    return F.broadcast(checkpointed) if can_broadcast else checkpointed


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those in groups small enough for a window and those in skewed groups.

    Group sizes are estimated by sampling on the row IDs in ``id_cols``; the estimate only affects
    which output a whole group goes to. At most ``MAX_CROWDED_GROUPS`` hot keys are broadcast,
    largest groups first. Null keys form a group like any other.
    """
    keyed = rows.withColumn("_group", F.struct(*keys))
    # Hash-based sampling lets Spark push the filter down to the scan, before any parsing.
    sample = keyed.filter(F.pmod(F.xxhash64(*id_cols), SAMPLE_EVERY) == 0)
    large_groups = (
        sample.groupBy("_group")
        .count()
        .filter(F.col("count") * SAMPLE_EVERY >= CROWDED_ROWS)
    )
    hot_keys = checkpoint(
        large_groups.orderBy(F.desc("count")).limit(MAX_CROWDED_GROUPS)
    )
    if hot_keys.isEmpty():
        return rows, rows.limit(0)
    rows = checkpoint(rows)
    hot_keys = F.broadcast(hot_keys)
    join_condition = F.struct(*keys) == F.col("_group")
    return rows.join(hot_keys, join_condition, "left_anti"), rows.join(
        hot_keys, join_condition, "left_semi"
    )


def _checkpoint_and_check_size(
    rows: DataFrame, limit: int | None
) -> tuple[DataFrame, bool]:
    if limit is None:
        limit = int(
            rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
    observation = Observation()
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*rows.columns)))).alias(
        "bytes"
    )
    checkpointed = checkpoint(rows.observe(observation, size_bytes))
    return checkpointed, (observation.get.get("bytes") or 0) <= limit


def _add_salt(
    rows: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    return rows.withColumns(
        {"_group": F.struct(*keys), "_salt": F.pmod(F.hash(*salt_cols), NUM_SALTS)}
    )


def _salts_by_group(salted: DataFrame, *agg_exprs: Column) -> DataFrame:
    return salted.groupBy("_group").agg(
        F.collect_set("_salt").alias("_salt"), *agg_exprs
    )


def _join_replicated_groups(
    salted: DataFrame, groups: DataFrame, how: str
) -> DataFrame:
    replicated = groups.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated, ["_group", "_salt"], how).drop("_group", "_salt")
