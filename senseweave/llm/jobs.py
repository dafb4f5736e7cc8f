"""Ready-to-run jobs that apply the corpus operators to a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from senseweave.llm.decontamination import find_matches, summarize_matches
from senseweave.llm.lexicon import Lexicon
from senseweave.llm.minhash import SimilarityConfig
from senseweave.llm.mixing import SourceMix, cycling_weights
from senseweave.llm.near_duplicates import group_near_duplicates
from senseweave.llm.neighbours import LearnedIndex
from senseweave.llm.page_archives import read_pages, write_pages
from senseweave.llm.passages import remove_duplicate_passages
from senseweave.llm.sharding import assign_shards
from senseweave.llm.token_counts import count_tokens
from senseweave.llm.token_store import read_tokens, write_tokens
from senseweave.llm.toxicity import learn_lexicon, score_toxicity
from senseweave.sources.storage import output_folder
from senseweave.sources.tables import table_path

END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 40
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(
    shingle_words=3, threshold=0.85, band_rows=6
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_corpus_lexicon(documents: DataFrame, data_dir: str) -> Lexicon:
    """Fit a toxicity lexicon on the labels in the training split."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return learn_lexicon(documents, labels.filter(~is_held_out()))


def store_token_planes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token ids, then read back each document's offset, length and checksum."""
    tokens_dir = output_folder(spark, output_dir, "tokens")
    write_tokens(read_corpus_table(spark, data_dir), tokens_dir, END_OF_DOCUMENT)
    stored = read_tokens(spark, tokens_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def compute_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 2,048 tokens."""
    return count_tokens(read_corpus_table(spark, data_dir))


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a lexicon fitted on the training split."""
    documents = read_corpus_table(spark, data_dir)
    scored = score_toxicity(documents, fit_corpus_lexicon(documents, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "n_hits"
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100.

    Self-matches are excluded.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return LearnedIndex.build(embeddings).search(embeddings.filter("vec_id % 100 = 0"))


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report the removed spans."""
    return remove_duplicate_passages(read_corpus_table(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    return SourceMix(
        read_corpus_table(spark, data_dir), cycling_weights(SOURCE_WEIGHTS)
    ).shares()


def assign_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of roughly equal size.

    ``law`` marks the assignment as size-based. ``grown_shard`` is null because adding a shard
    would repack all documents.
    """
    return assign_shards(read_corpus_table(spark, data_dir), NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC, then read back each page's record metadata and payload digest."""
    archive_dir = output_folder(spark, output_dir, "archives")
    write_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    size = F.length("payload").cast("long")
    digest = F.sha1("payload")
    pages = read_pages(spark, archive_dir, payload_bytes=size, payload_digest=digest)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap and matched items, using a ten-word window."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    matched = summarize_matches(
        find_matches(read_corpus_table(spark, data_dir), benchmark)
    )
    return matched.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
