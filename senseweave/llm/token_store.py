"""Store a corpus as a single stream of token ids, in plane files with a manifest.

Each task attempt writes its own file. The manifest is a Parquet table committed by Spark, so it
lists only files from successful attempts, and readers never see orphaned files.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from senseweave.llm import ragged
from senseweave.llm.plane_files import Layout, PlaneReader, PlaneWriter
from senseweave.llm.texts import iter_chunks, text_bytes, to_python_list
from senseweave.llm.vocabulary import TokenizationCache, read_tokenizer
from senseweave.session import broadcast_with_code, register_package_by_value
from senseweave.sources.storage import StoragePath, resolve_filesystem

_ENCODE_BATCH_BYTES = 4096
_READ_BATCH_IDS = 1024**2


class TextEncoder:
    """Encodes texts with ``tokenizers`` and appends an end-of-sequence (EOS) id to each."""

    def __init__(self, tokenizer_json: str, eos_id: int) -> None:
        self._definition = tokenizer_json
        self._end_id = eos_id
        self._memo = TokenizationCache(tokenizer_json)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _word_ends(self) -> np.ndarray:
        """A boolean mask of end-of-word tokens, indexed by token id."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        vocabulary = self._tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return mask

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text, including EOS."""
        encoded, pieces_per_text = self._memo.apply(texts, self._encode_pieces)
        lengths = ragged.segment_sums(
            encoded.value_lengths().to_numpy(), pieces_per_text
        )
        ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), self._end_id)
        return ids, lengths + 1

    def _encode_pieces(self, pieces: list[str]) -> pa.Array:
        order = np.argsort([piece.isalpha() for piece in pieces], kind="stable")
        batches = iter_chunks(
            pa.array(pieces, pa.string()).take(order), _ENCODE_BATCH_BYTES
        )
        encoded = pa.concat_arrays(
            [self._encode_batch(to_python_list(batch)) for batch in batches]
        )
        return encoded.take(np.argsort(order))

    def _encode_batch(self, pieces: list[str]) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        # Encoding one joined string is cheaper. The result can be split on end-of-word tokens
        # as long as there is exactly one per piece.
        if (
            self._memo.by_word
            and self._word_ends.any()
            and all(map(str.isalpha, pieces))
        ):
            ids = np.array(encode([" ".join(pieces)])[0].ids, np.uint32)
            ends = np.flatnonzero(self._word_ends[ids]) + 1
            if len(ends) == len(pieces):
                return ragged.as_lists(ids, np.diff(ends, prepend=0))
        return pa.array(
            [result.ids for result in encode(pieces)], pa.list_(pa.uint32())
        )


def write_tokens(
    documents: DataFrame,
    store_dir: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    plane_bits: int = 8,
    block_ids: int = 65_536,
) -> None:
    """Encode each ``text``, append ``eos_id``, and write the ids in ascending ``doc_id`` order.

    Null or empty text is stored as just the EOS id, and long texts can span multiple blocks. Null
    document ids sort first. Rows with duplicate ids are all stored, ordered by text. Empty input
    produces an empty store. Other columns are ignored. An existing store is never overwritten.
    """
    spark = documents.sparkSession
    store_dir = StoragePath(spark, store_dir).absolute()
    if StoragePath(spark, f"{store_dir}/manifest").exists():
        raise FileExistsError(f"A token store already exists at {store_dir}")
    tokenizer_json = read_tokenizer(tokenizer_path)
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    layout = Layout(max_token_id.bit_length(), plane_bits, block_ids)
    encoder = broadcast_with_code(spark, TextEncoder(tokenizer_json, eos_id))

    partitioned = documents.select(
        "doc_id", text_bytes().alias("text")
    ).repartitionByRange("doc_id")
    id_type = partitioned.schema["doc_id"].dataType.simpleString()
    files = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: _write_file(batches, store_dir, encoder.value, layout),
        f"file string, first_id {id_type}, last_id {id_type}, n_documents long, n_ids long",
    )
    start = F.sum("n_ids").over(Window.orderBy("file")) - F.col("n_ids")
    files.withColumn("start", start).write.parquet(f"{store_dir}/manifest")


def read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one row per file with its ``doc_id`` range, counts and ``start`` stream offset."""
    return spark.read.parquet(f"{store_dir}/manifest")


def read_tokens(
    spark: SparkSession, store_dir: str, start: int = 0, stop: int = sys.maxsize
) -> DataFrame:
    """Read stored documents as rows of ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    The ``start`` column is the document's token offset in the stream. ``ids`` are packed as
    little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.

    To resume training or split the stream, select the documents whose offset is in
    ``[start, stop)``. They are returned in full, and only their files and chunks are fetched.
    """
    register_package_by_value()
    store_dir = StoragePath(spark, store_dir).absolute()
    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)
    manifest = read_manifest(spark, store_dir).filter(overlaps)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(
                f"{store_dir}/{entry['file']}", entry["start"], (start, stop)
            )

    id_type = manifest.schema["first_id"].dataType.simpleString()
    files = manifest.select("file", "start").repartitionByRange(
        max(1, manifest.count()), "file"
    )
    return files.mapInArrow(
        read_partition, f"doc_id {id_type}, start long, n_tokens long, ids binary"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    store_dir: str,
    encoder: TextEncoder,
    layout: Layout,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filename = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.planes"
    fs, path = resolve_filesystem(store_dir)
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/{filename}") as file:
        writer, doc_ids, lengths = PlaneWriter(file, layout), [], []
        for batch in chain([first_batch], batches):
            # Copy the column, since a reference to it would keep the batch's texts in memory.
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            for ids, counts in map(encoder.encode, iter_chunks(batch["text"])):
                writer.append(ids)
                lengths.append(counts)
        doc_ids = pa.concat_arrays(doc_ids)
        writer.finish(
            pa.table({"doc_id": doc_ids, "n_tokens": np.concatenate(lengths)})
        )
    yield pa.record_batch(
        {
            "file": [filename],
            "first_id": doc_ids[:1],
            "last_id": doc_ids[-1:],
            "n_documents": [len(doc_ids)],
            "n_ids": [writer.n_ids],
        }
    )


def _read_file(
    path: str, base_offset: int, token_range: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_filesystem(path)
    with fs.open_input_file(path) as file:
        reader = PlaneReader(file)
        documents = reader.documents()
        doc_ids = documents["doc_id"].combine_chunks()
        lengths = documents["n_tokens"].to_numpy()
        offsets = ragged.lengths_to_offsets(lengths)
        low, high = np.searchsorted(base_offset + offsets[:-1], token_range)
        batch_starts = low + np.flatnonzero(
            ragged.run_start_mask(offsets[low:high] // _READ_BATCH_IDS)
        )
        for start, stop in pairwise([*batch_starts, high]):
            ids = reader.read(offsets[start], offsets[stop])
            byte_offsets = pa.array(
                (offsets[start : stop + 1] - offsets[start]) * 4, pa.int32()
            )
            buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": base_offset + offsets[start:stop],
                    "n_tokens": lengths[start:stop],
                    "ids": pa.Array.from_buffers(pa.binary(), stop - start, buffers),
                }
            )
