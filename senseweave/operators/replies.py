"""Parse and validate raw model replies.

Every validator takes rows with a ``body`` and adds typed columns and an ``error``. The typed
columns are null wherever ``error`` is set, so an invalid reply never fails a job and is never
treated as valid.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.functions.columns import with_columns_evaluated_once, first_failed_check
from senseweave.functions.json import parse_strict_object
from senseweave.functions.text import strip_text
from senseweave.schemas import (
    ACTION_TYPES,
    DECISIONS,
    PRIORITIES,
    STRING_ARRAY,
    URGENCIES,
)

# The JSON type of each field, in the order in which errors are reported.
DECISION_FIELDS = {
    "should_act": "boolean",
    "decision": "string",
    "action_type": "string",
    "priority": "string",
    "confidence": "number",
    "reason": "string",
    "message": "string",
}
ALERT_FIELDS = {
    "alert": "boolean",
    "urgency": "string",
    "hazard": "string",
    "evidence": "string",
    "recommended_action": "string",
    "status": "string",
    "confidence": "number",
}

_SQL_TYPES = {
    "boolean": "BOOLEAN",
    "string": "STRING",
    "number": "DOUBLE",
    "array": STRING_ARRAY,
}
_DECISION_CHOICES = {
    "decision": DECISIONS,
    "action_type": ACTION_TYPES,
    "priority": PRIORITIES,
}
_CONFIDENCE_ERROR_SQL = (
    "if(reply.values.confidence BETWEEN 0 AND 1, NULL, 'range:confidence')"
)
# Conditional alert fields, mapped to the value of `alert` for which they are required.
_ALERT_FLAG_BY_FIELD = {
    "urgency": True,
    "hazard": True,
    "evidence": True,
    "recommended_action": True,
    "status": False,
}


def get_task_calls(media_replies: DataFrame, *task_names: str) -> DataFrame:
    """Return the deduplicated logged calls for the given tasks."""
    calls = media_replies.filter(F.col("task").isin(*task_names))
    return calls.select("reply_id", "file_id", "task", "body").distinct()


def build_schema(fields: Mapping[str, str]) -> str:
    """Build the DDL schema string for ``fields``."""
    return ", ".join(f"{name} {_SQL_TYPES[kind]}" for name, kind in fields.items())


def parse_body(fields: Mapping[str, str]) -> Column:
    """Parse ``body`` into the ``types`` and ``values`` of ``fields``; null if not strict JSON."""
    return parse_strict_object(
        "body", {name: _SQL_TYPES[kind] for name, kind in fields.items()}
    )


def parse_replies(rows: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add the result of :func:`parse_body` as ``reply``, the column the error expressions read."""
    return with_columns_evaluated_once(rows, reply=parse_body(fields))


def syntax_error() -> Column:
    """Return the syntax error of a parsed row: ``no_body``, ``not_json`` or null."""
    return F.expr(
        "CASE WHEN body IS NULL THEN 'no_body' WHEN reply IS NULL THEN 'not_json' END"
    )


def schema_error(fields: Mapping[str, str]) -> Column:
    """Return the error for the first of ``fields`` that is missing or mistyped in a parsed row."""
    return F.expr(f"coalesce({', '.join(starmap(_field_error_sql, fields.items()))})")


def decision_value_error() -> Column:
    """Return the first enum or range error of a parsed decision that passed the schema check."""
    errors = [
        *starmap(_enum_error_sql, _DECISION_CHOICES.items()),
        _CONFIDENCE_ERROR_SQL,
    ]
    return F.expr(f"coalesce({', '.join(errors)})")


def decision_error() -> Column:
    """Return the first syntax, schema or value error of a parsed decision."""
    return F.coalesce(
        syntax_error(), schema_error(DECISION_FIELDS), decision_value_error()
    )


def alert_error() -> Column:
    """Return the first syntax, schema or value error of a parsed safety reply."""
    errors = [
        _alert_field_sql(name, _field_error_sql(name, kind))
        for name, kind in ALERT_FIELDS.items()
    ]
    errors += [
        _alert_field_sql("urgency", _enum_error_sql("urgency", URGENCIES)),
        _CONFIDENCE_ERROR_SQL,
    ]
    return F.coalesce(syntax_error(), *map(F.expr, errors))


def with_validation_result(
    parsed: DataFrame, error: Column, values: Mapping[str, str]
) -> DataFrame:
    """Replace ``reply`` with ``error`` and the SQL ``values``, which are null for invalid rows."""
    value_exprs = (
        f"if(error IS NULL, {value}, NULL) AS {name}" for name, value in values.items()
    )
    return with_columns_evaluated_once(parsed, error=error).selectExpr(
        "* EXCEPT (reply)", *value_exprs
    )


def validate_decisions(rows: DataFrame) -> DataFrame:
    """Add the seven decision fields, unchanged, and the first validation error."""
    values = {name: f"reply.values.{name}" for name in DECISION_FIELDS}
    return with_validation_result(
        parse_replies(rows, DECISION_FIELDS), decision_error(), values
    )


def validate_alerts(rows: DataFrame) -> DataFrame:
    """Add the fields of an alert or no-alert reply, and the first validation error."""
    values = {
        name: _alert_field_sql(name, f"reply.values.{name}") for name in ALERT_FIELDS
    }
    return with_validation_result(
        parse_replies(rows, ALERT_FIELDS), alert_error(), values
    )


def validate_fields(rows: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add ``fields``, a mapping of names to JSON types, and the first validation error.

    In addition to the type checks, strings must not be blank and ``confidence`` must be in [0, 1].
    """
    string_fields = (name for name, kind in fields.items() if kind == "string")
    value_errors = [
        F.when(strip_text(f"reply.values.{name}") == "", f"empty:{name}")
        for name in string_fields
    ]
    value_errors += [F.expr(_CONFIDENCE_ERROR_SQL)] if "confidence" in fields else []
    error = F.coalesce(syntax_error(), schema_error(fields), *value_errors)
    values = {name: f"reply.values.{name}" for name in fields}
    return with_upstream_errors(
        with_validation_result(parse_replies(rows, fields), error, values)
    )


def with_upstream_errors(
    rows: DataFrame, fields: Iterable[str] = (), **checks: Column
) -> DataFrame:
    """Give upstream errors precedence over reply errors, and set ``fields`` to null on any error.

    A null body is reported as ``no_reply``, since the caller received no response.
    """
    error = F.coalesce(
        first_failed_check({**checks, "no_reply": F.isnull("body")}), "error"
    )
    value_exprs = {name: F.expr(f"if(error IS NULL, {name}, NULL)") for name in fields}
    return rows.withColumn("error", error).withColumns(value_exprs)


def _alert_field_sql(name: str, value: str) -> str:
    """Build SQL that yields ``value`` if the field applies given the ``alert`` flag, else null."""
    if name not in _ALERT_FLAG_BY_FIELD:
        return value
    return f"if(reply.values.alert = {_ALERT_FLAG_BY_FIELD[name]}, {value}, NULL)"


def _field_error_sql(name: str, kind: str) -> str:
    type_col = f"reply.types.{name}"
    return f"if({type_col} IS NULL, 'missing:{name}', if({type_col} = '{kind}', NULL, 'type:{name}'))"


def _enum_error_sql(name: str, allowed: tuple[str, ...]) -> str:
    return f"if(reply.values.{name} IN ({', '.join(map(repr, allowed))}), NULL, 'enum:{name}')"
