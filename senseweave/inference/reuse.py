"""Inference cache that deduplicates model calls by content hash, within and across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from senseweave.functions.columns import first_failed_check
from senseweave.inference.models import Model
from senseweave.inference.tasks import ANALYSE_BYTES, Task
from senseweave.primitives.joins import checkpoint_for_lookup, with_group_totals
from senseweave.sources.sinks import BatchLog
from senseweave.sources.storage import checkpoint

_CACHE_KEY = ["modality", "digest"]
_CACHE_SCHEMA = "modality STRING, digest BINARY, result STRING, failure STRING"


def infer_with_cache(
    files_df: DataFrame, model: Model, cache_dir: str, task: Task = ANALYSE_BYTES
) -> DataFrame:
    """Return the model's result for each file's content, caching results in ``cache_dir``.

    Only cache misses are sent to the model, using the file with the lowest id per cache key, so a
    rerun retries only the failed calls. Use a separate directory for each model and task.
    """
    cache = BatchLog(files_df.sparkSession, cache_dir, _CACHE_SCHEMA)
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    digests_df = checkpoint(files_df.select("file_id", "modality", digest))

    def read_cached_results() -> DataFrame:
        return cache.read().filter("result IS NOT NULL").drop("failure")

    cache_misses_df = checkpoint_for_lookup(
        digests_df.filter("digest IS NOT NULL")
        .groupBy(*_CACHE_KEY)
        .agg(F.min("file_id").alias("file_id"))
        .join(read_cached_results(), _CACHE_KEY, "left_anti")
    )
    requests_df = files_df.select("file_id", "file_path", "content").join(
        cache_misses_df, "file_id"
    )
    responses_df = model.ask(requests_df, task, "file_id", F.col("content"))
    cache.append(
        responses_df.selectExpr(*_CACHE_KEY, "body AS result", "failure"),
        cache.next_batch_id(),
    )

    # Union in the cached results so one salted join attaches both the lowest id and the result.
    cached_df = read_cached_results().withColumnRenamed("result", "stored")
    enriched_df = with_group_totals(
        digests_df.unionByName(cached_df, allowMissingColumns=True),
        _CACHE_KEY,
        ["file_id"],
        inferred_file_id=F.expr("min(file_id) FILTER (WHERE digest IS NOT NULL)"),
        result=F.max("stored"),
    )
    error = first_failed_check(
        {"no_content": F.isnull("digest"), "model_failed": F.isnull("result")}
    )
    return enriched_df.filter("file_id IS NOT NULL").select(
        "file_id", "modality", "inferred_file_id", "result", error.alias("error")
    )
