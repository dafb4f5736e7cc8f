"""JSON parsing that is stricter than Spark's defaults, and serialization that preserves nulls."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from senseweave.functions.columns import ColumnOrName, bind

_CORRUPT_RECORD_COLUMN = "_damaged"

# Maps the first three letters of each variant type name to its JSON type.
_JSON_TYPES = """map(
    'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
    'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'object', 'VOI', 'null')"""


def parse_record(text: ColumnOrName, schema: str, non_finite: bool = False) -> Column:
    """Parse a JSON object into a struct. A type mismatch nulls only the affected field.

    ``from_json`` also returns partial results for malformed JSON, so the few records it flags as
    corrupt are revalidated with a strict parser. With ``non_finite``, the strings that Spark
    writes for NaN and +/-Infinity are parsed as numbers.
    """
    options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(non_finite).lower(),
    }

    def null_if_malformed(record: Column) -> Column:
        well_formed = F.isnull(record[_CORRUPT_RECORD_COLUMN]) | F.isnotnull(
            F.try_parse_json(text)
        )
        return F.when(well_formed, record.dropFields(_CORRUPT_RECORD_COLUMN))

    return bind(
        F.from_json(text, f"{schema}, {_CORRUPT_RECORD_COLUMN} STRING", options),
        null_if_malformed,
    )


def parse_strict_object(text: str, fields: Mapping[str, str]) -> Column:
    """Parse ``fields`` from exactly one strictly valid JSON object; return null for other input.

    ``fields`` maps keys to SQL types. The result has two structs: ``types`` gives each field's
    JSON type, or null if the key is missing, and ``values`` its value cast to the SQL type.

    The variant parser rejects NaN and duplicate keys, but ignores trailing content after the first
    value. To detect it, the input is wrapped in an array with its own hash as the second element.
    The hash is only parsed in that position if nothing follows the object.
    """
    wrapped_sql = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    is_object = rf"{text} RLIKE r'\A\s*\{{'"
    is_valid = (
        f"{is_object} AND try_variant_get(pair, '$[1]', 'long') = xxhash64({text})"
    )
    field_exprs = {name: f"variant_get(pair, '$[0].{name}')" for name in fields}
    types = ", ".join(
        f"{_json_type_sql(expr)} AS {name}" for name, expr in field_exprs.items()
    )
    values = ", ".join(
        f"try_variant_get(pair, '$[0].{name}', '{dtype}') AS {name}"
        for name, dtype in fields.items()
    )
    record = f"named_struct('types', struct({types}), 'values', struct({values}))"
    return F.expr(
        f"transform(array({wrapped_sql}), pair -> if({is_valid}, {record}, NULL))[0]"
    )


def parse_variant_map(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of variants; return null for other input."""
    return F.try_variant_get(F.try_parse_json(text), "$", "MAP<STRING, VARIANT>")


def json_type(value: str) -> Column:
    """Return a variant's JSON type name: string, number, boolean, array, object or ``"null"``."""
    return F.expr(_json_type_sql(value))


def to_json_text(record: ColumnOrName) -> Column:
    """Serialize a struct to single-line JSON, with null fields included and non-ASCII unescaped."""
    return F.to_json(record, {"ignoreNullFields": "false"})


def to_json_line(*fields: ColumnOrName) -> Column:
    """Serialize ``fields`` as one JSON object using :func:`to_json_text`."""
    return to_json_text(F.struct(*fields))


def _json_type_sql(variant: str) -> str:
    return f"{_JSON_TYPES}[left(schema_of_variant({variant}), 3)]"
