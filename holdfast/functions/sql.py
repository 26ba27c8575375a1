"""Helpers for building SQL expression strings."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name for use in an expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float) -> str:
    """Format a Python value as a SQL literal. Floats become double literals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def literal_list(values: Iterable[str | bool | int | float]) -> str:
    """Format values as comma-separated literals for `IN (...)` or `array(...)`."""
    return ", ".join(map(literal, values))


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def lookup(key: str, mapping: Mapping) -> str:
    """Look up `key` in a small mapping, returning null if it is missing."""
    return f"try_element_at(map({literal_list(item for pair in mapping.items() for item in pair)}), {key})"


def let(body: str, **bindings: str) -> str:
    """Bind named values for use in `body`, evaluating each once. A binding may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert named expressions to aliased SQL strings for `selectExpr`."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def to_columns(**expressions: str) -> list[Column]:
    """Convert named expressions to aliased Columns for `agg` or `select`."""
    return [F.expr(expression) for expression in to_select_exprs(expressions)]
