"""Operations on the context update log: latest versions, upserts, forward fill and coverage.

A context id encodes a specific second, so a user has at most one current context per second,
regardless of how many devices report for that user. This bound also holds for everything built on
:func:`current_contexts`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.functions.columns import ColumnOrName
from senseweave.functions.numbers import valid_confidence
from senseweave.functions.time import context_second, is_context_id, utc_date
from senseweave.primitives.timeline import with_range_aggregates
from senseweave.schemas import (
    AUDIO,
    CONTEXT_KEY,
    MODALITIES,
    STRING_ARRAY,
    VISION,
    Modality,
)

SECTION_NAMES = tuple(modality.name for modality in MODALITIES)
MAX_STALENESS_SECONDS = 60


def current_contexts(updates: DataFrame, *fields: str) -> DataFrame:
    """Return the key, ``second`` and ``fields`` of the latest version of each well-formed context.

    ``fields`` are SQL expressions such as ``"audio.transcript"``. Other fields are neither read
    from storage nor shuffled.
    """
    versions = updates.filter(is_context_id("context_id")).selectExpr(
        *CONTEXT_KEY, "update_id", f"struct({', '.join(fields)}) AS version"
    )
    latest = versions.groupBy(*CONTEXT_KEY).agg(
        F.expr("max_by(version, update_id) AS version")
    )
    return latest.select(
        *CONTEXT_KEY, context_second("context_id").alias("second"), "version.*"
    )


def context_subject(context_id: ColumnOrName = "context_id") -> Column:
    """Build the ``user_id/context_id`` string that identifies the subject of a model call."""
    return F.concat("user_id", F.lit("/"), context_id)


def find_malformed_updates(updates: DataFrame) -> DataFrame:
    """Return the updates whose context id is null or malformed."""
    return updates.filter(~is_context_id("context_id").eqNullSafe(True))


def compact_updates(updates: DataFrame) -> DataFrame:
    """Return the full latest version of each context, with its start time and version count."""
    # Count separately to keep the wide rows out of the extra shuffle that a distinct count needs.
    counts = updates.groupBy(*CONTEXT_KEY).agg(
        F.count_distinct("update_id").alias("versions")
    )
    latest = current_contexts(updates, "created_at", *SECTION_NAMES)
    bucket_start = F.timestamp_seconds("second").alias("bucket_start")
    return latest.join(counts.hint("merge"), list(CONTEXT_KEY)).select(
        "context_id", "user_id", "created_at", *SECTION_NAMES, bucket_start, "versions"
    )


def with_context_date(contexts: DataFrame) -> DataFrame:
    """Add the UTC date of each context's bucket, the partition column of context tables."""
    return contexts.withColumn("context_date", utc_date(context_second("context_id")))


def fill_from(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` contexts into ``stored`` ones, filling only null fields and empty arrays.

    ``outcome`` indicates whether a context was inserted, updated or left unchanged.
    """

    def pack_as_struct(contexts: DataFrame, alias: str) -> DataFrame:
        return contexts.select(
            *CONTEXT_KEY, F.struct("created_at", *SECTION_NAMES).alias(alias)
        )

    joined = pack_as_struct(stored, "old").join(
        pack_as_struct(new, "new"), list(CONTEXT_KEY), "full"
    )
    merged = joined.withColumns(
        {modality.name: _merge_section(modality) for modality in MODALITIES}
    )
    unchanged_sql = " AND ".join(f"{name} <=> old.{name}" for name in SECTION_NAMES)
    outcome_sql = (
        f"if(old IS NULL, 'inserted', if({unchanged_sql}, 'unchanged', 'updated'))"
    )
    return merged.withColumn("outcome", F.expr(outcome_sql)).selectExpr(
        "context_id",
        "user_id",
        "if(outcome = 'unchanged', old.created_at, new.created_at) AS created_at",
        *SECTION_NAMES,
        "outcome",
    )


def forward_fill_sections(
    updates: DataFrame, max_age_seconds: int = MAX_STALENESS_SECONDS
) -> DataFrame:
    """Forward-fill each user's missing sections from contexts at most ``max_age_seconds`` older."""
    last_seen = {
        f"{name}_donor": F.expr(
            f"last(if({name}.timestamp IS NOT NULL, struct(second, {name}), NULL)) IGNORE NULLS"
        )
        for name in SECTION_NAMES
    }
    contexts = current_contexts(updates, *SECTION_NAMES)
    return with_range_aggregates(
        contexts, ["user_id"], -max_age_seconds, 0, **last_seen
    ).selectExpr(
        *CONTEXT_KEY,
        *(f"coalesce({name}_donor.{name}, {name}) AS {name}" for name in SECTION_NAMES),
        *(f"second - {name}_donor.second AS {name}_age" for name in SECTION_NAMES),
    )


def compute_daily_coverage(updates: DataFrame) -> DataFrame:
    """Compute context counts and mean model confidence by modality, per user and day."""
    scored_modalities = (VISION.name, AUDIO.name)
    contexts = current_contexts(
        updates,
        *(f"{name}.timestamp IS NOT NULL AS with_{name}" for name in SECTION_NAMES),
        *(f"{name}.confidence AS {name}_confidence" for name in scored_modalities),
    )

    def mean_confidence(name: str) -> Column:
        confidence = F.when(
            F.col(f"with_{name}"), valid_confidence(f"{name}_confidence")
        )
        return F.avg(confidence).alias(f"{name}_confidence")

    presence_columns = [f"with_{name}" for name in SECTION_NAMES]
    by_user_day = with_context_date(contexts).groupBy("user_id", "context_date")
    return by_user_day.agg(
        F.count("*").alias("contexts"),
        *(F.count_if(name).alias(name) for name in presence_columns),
        F.count_if(F.expr(" AND ".join(presence_columns))).alias("complete"),
        *map(mean_confidence, scored_modalities),
    )


def _merge_section(modality: Modality) -> Column:
    """Merge one modality's section from the ``old`` and ``new`` structs."""

    def merge_field(name: str, dtype: str) -> str:
        old = f"old.{modality.name}.{name}"
        new = f"new.{modality.name}.{name}"
        has_old_value = (
            f"size({old}) > 0" if dtype == STRING_ARRAY else f"{old} IS NOT NULL"
        )
        return f"if({has_old_value}, {old}, {new}) AS {name}"

    fields = ", ".join(
        merge_field(name, dtype) for name, dtype in modality.fields.items()
    )
    return F.expr(f"if(new IS NULL, old.{modality.name}, struct({fields}))")
