"""Pipeline that turns raw documents into training shards.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Handling of nulls, empty text, duplicate rows
and empty tables follows the operator that each stage calls.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from senseweave.llm.decontamination import drop_contaminated
from senseweave.llm.jobs import (
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    fit_corpus_lexicon,
    read_corpus_table,
)
from senseweave.llm.mixing import SourceMix, cycling_weights
from senseweave.llm.near_duplicates import drop_near_duplicates
from senseweave.llm.sharding import shard_documents
from senseweave.llm.toxicity import drop_toxic
from senseweave.session import build_session
from senseweave.sources.sinks import SUCCESS_MARKER_OPTIONS
from senseweave.sources.storage import StoragePath, output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on ``labels``. Rows with null text are kept."""
    return drop_toxic(docs, fit_corpus_lexicon(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Documents with no words are all kept, and duplicate rows are collapsed to one.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a ``benchmark`` item, or a whole shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to exactly its target share of the word count.

    Upsampled copies keep their ``doc_id``. Documents with no words don't count and are dropped.
    """
    length_fns = {"n_chars": F.length} if "n_chars" in docs.columns else {}
    return SourceMix(docs, cycling_weights(SOURCE_WEIGHTS)).documents(**length_fns)


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, keeping every row. Identical texts share a shard."""
    return shard_documents(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Apply the stages to ``documents``. Each writes a Parquet table that the next one reads.

    With ``resume``, a rerun on the same input skips the stages already completed in ``output_dir``.
    Tables are never overwritten: an incomplete table, or any table downstream of it, is an error.
    """
    output_path = output_folder(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        resume = (
            resume and StoragePath(spark, f"{output_path}/{name}/_SUCCESS").exists()
        )
        if not resume:
            stage(spark, docs, sf_dir).write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                f"{output_path}/{name}"
            )
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="go on after the finished stages"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.output, args.resume)
