"""Helpers for counting words and applying batched Python functions to text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from senseweave.llm import ragged
from senseweave.session import register_package_by_value

# Word-delimiting whitespace, for use in a regex character class. Matches ``bytes.split``.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
CHUNK_BYTES = 4 * 1024**2


def text_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(col_name, F.lit("")).cast("binary")


def word_count(col_name: str = "text") -> Column:
    """Count the words in each text, returning 0 for null."""
    return F.regexp_count(F.coalesce(col_name, F.lit("")), F.lit(WORD)).cast("long")


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slice an array into chunks of about ``chunk_bytes`` bytes without splitting any text."""
    offsets = ragged.lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [0, *np.flatnonzero(np.diff(offsets // chunk_bytes)) + 1, len(texts)]
    return (texts[start:stop] for start, stop in pairwise(boundaries))


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column in chunks, using an Arrow UDF.

    ``func`` receives chunks of non-null UTF-8 texts and returns one value per text. Memory usage
    therefore scales with ``chunk_bytes`` or the longest text rather than with the partition size.
    """
    register_package_by_value()

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(text_bytes())
