"""Many-to-one joins that are robust to key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from tillguard import settings
from tillguard.operators.partitioning import repartition_if_large
from tillguard.operators.slicing import SLICE, Slicing

_WORD_BYTES = 8


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    outline: DataFrame | None = None,
) -> DataFrame:
    """Broadcast-join ``table`` if it fits the broadcast threshold, otherwise use ``salted_join``.

    The size check scans ``table``, so it should be stored or materialized.
    """
    if measure_table_bytes(table) <= settings.max_broadcast_bytes(table.sparkSession):
        return rows.join(broadcast(table), list(key), how)
    return salted_join(rows, table, key, spread_by=spread_by, how=how, outline=outline)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    outline: DataFrame | None = None,
) -> DataFrame:
    """Join on ``key``, salting hot keys (including null) to spread their rows across tasks.

    ``spread_by`` is a column of ``rows`` that distinguishes rows with the same key. If given,
    ``outline`` holds the same rows in a form that is cheaper to scan, and is used to find hot keys.
    """
    slicing = Slicing(rows if outline is None else outline, key, [spread_by])
    salted = repartition_if_large(
        slicing.assign(rows), slicing.row_count, *slicing.partition_columns
    )
    return slicing.join(salted, table, how).drop(SLICE)


def measure_table_bytes(table: DataFrame) -> int:
    """Return the uncompressed byte size of a table of scalars, text, structs and numeric arrays."""
    row_bytes = _struct_size_expr("", table.schema)
    return table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def _struct_size_expr(prefix: str, schema: StructType) -> str:
    size_exprs = [f"{_WORD_BYTES * (len(schema) + 1)}L"]
    for field in schema:
        column = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({column}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"coalesce(array_size({column}), 0) * {_WORD_BYTES}L")
        elif isinstance(field.dataType, StructType):
            size_exprs.append(_struct_size_expr(f"{column}.", field.dataType))
    return " + ".join(size_exprs)
