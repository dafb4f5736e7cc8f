"""String and array cleaning, and text normalization for whole-word matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from senseweave.functions.columns import ColumnOrName, as_column
from senseweave.schemas import STRING_ARRAY

_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# The lookbehind keeps matching linear-time on strings with long runs of internal whitespace.
_OUTER_SPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"
_WORD_CHARACTERS = r"\p{L}\p{N}"


def strip_text(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` removes only plain spaces."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def default_empty_array(items: ColumnOrName) -> Column:
    """Replace a null string array with ``[]``."""
    return F.coalesce(items, F.expr(f"CAST(array() AS {STRING_ARRAY})"))


def clean_string_list(items: ColumnOrName) -> Column:
    """Strip each element and drop null and blank ones, preserving order and duplicates."""
    return _drop_blanks(F.transform(items, strip_text))


def item_set(items: ColumnOrName) -> Column:
    """Lowercase and deduplicate an array, dropping null and empty elements."""
    return F.array_distinct(_drop_blanks(F.transform(items, F.lower)))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits, preserving order."""
    return F.array_remove(F.split(spaced_words(text), " "), "")


def spaced_words(text: ColumnOrName) -> Column:
    """Normalize text to lowercase, space-padded tokens: ``"A cup!"`` becomes ``" a cup "``.

    This reduces whole-word phrase matching to a substring check.
    """
    return _normalize_text(text, _WORD_CHARACTERS)


def normalize_texts(texts: ColumnOrName) -> Column:
    """Normalize an array like :func:`spaced_words`, joined by ``|`` so no match spans elements."""
    without_pipes = F.transform(
        texts, lambda text: F.replace(text, F.lit("|"), F.lit(" "))
    )
    return _normalize_text(F.array_join(without_pipes, " | "), f"{_WORD_CHARACTERS}|")


def is_filled(text: ColumnOrName) -> Column:
    """Check that a string is non-empty. Null input returns null, so filters drop it too."""
    return as_column(text) != ""


def _normalize_text(text: ColumnOrName, allowed_chars: str) -> Column:
    return F.lower(
        F.regexp_replace(
            F.concat(F.lit(" "), text, F.lit(" ")), f"[^{allowed_chars}]+", " "
        )
    )


def _drop_blanks(items: Column) -> Column:
    return default_empty_array(F.filter(items, is_filled))
