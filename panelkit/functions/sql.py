"""Format identifiers and literals for Spark SQL."""

import json
import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

Constant = str | int | float | date | None


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Format a Python constant as a SQL literal. Use `typed_literal` for strings that come from the data."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def struct_of(expressions: Iterable[str]) -> str:
    return f"struct({', '.join(expressions)})"


def literal_array(values: Iterable[Constant]) -> str:
    return array_of(map(literal, values))


def is_in(expression: str, values: Iterable[Constant]) -> str:
    return f"{expression} IN ({', '.join(map(literal, values))})"


def let_binding(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`.

    Also needed for derived columns referenced in a lambda, which Spark may inline and recompute for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to one typed literal, sent in a single call and never parsed as SQL."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
