"""Column expressions for cleaning amounts, labels and ids."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, from_json, lit, regexp_extract

from tillguard.schema import LABEL


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"CASE WHEN abs({column}) < double('infinity') THEN {column} END")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def is_fraud() -> Column:
    """Return true only for label 1. An unknown label counts as legitimate."""
    return expr(f"{LABEL} <=> 1")


def binary_label() -> Column:
    """Return the model's target label: 1 for fraud, otherwise 0."""
    return is_fraud().cast("int")


def parse_prefixed_id(column: str, prefix: str) -> Column:
    """Extract N from ``<prefix>N``, where N is a canonical decimal integer; otherwise return null."""
    return regexp_extract(column, rf"\A\Q{prefix}\E(0|-?[1-9][0-9]*)\z", 1).try_cast(
        "bigint"
    )


def long_array(numbers: Iterable[int]) -> Column:
    """Build a constant bigint array, sent to the JVM as a single string regardless of length."""
    return from_json(lit(json.dumps(list(numbers))), "array<bigint>")


def is_one_of(expression: str, values: Iterable[int | str | None]) -> Column:
    """Build an ``IN`` predicate that supports pushdown, sent to the JVM as a single expression."""
    values = set(values)
    literals = [
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else str(value)
        for value in sorted(values - {None})
    ]
    predicates = [f"{expression} IN ({', '.join(literals)})"] if literals else ["false"]
    return expr(" OR ".join(predicates + [f"{expression} IS NULL"] * (None in values)))
