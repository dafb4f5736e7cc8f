"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = """id key row root label kept count size score n_tokens weight taken before matches shard
    slot payload content original _group _salt"""

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's THEY'RE we'll 12345 3.14 don't_",
    "İstanbul ΟΔΟΣ STRAẞE ﬁn é ́lone",
    "no break em\x1cfile\x85next​zero\x00nul",
    "日本語のテキスト 🙂👩‍👩‍👧 مرحبا",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endof text|>",
    "a" * 3001 + " " + "!" * 777 + " " + "ab" * 900,
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random pseudo-words. Different seeds produce almost no shared n-grams."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki mo nu pa re si to vu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def replace_words(words: list[str], num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words and return the joined text."""
    positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return " ".join(
        f"x{seed}y{i}" if i in positions else word for i, word in enumerate(words)
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMN_NAMES.split()}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` tuples, with extra clashing columns."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    df = spark.createDataFrame(
        rows_with_source, "doc_id long, text string, source string"
    )
    return with_clashing_columns(df.repartition(3)).checkpoint()


def has_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> bool:
    """Assert that rows match in any order, including duplicate counts, and return True."""
    assert sorted(map(repr, map(tuple, actual))) == sorted(
        map(repr, map(tuple, expected))
    )
    return True
