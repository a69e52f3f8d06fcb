"""Partitioned Parquet tables that support safe overwrites, appends and upserts."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    substring_index,
)
from pyspark.sql.types import StructType

from tillguard.errors import InputError, SetupError
from tillguard.functions.values import is_one_of
from tillguard.operators.membership import KeySet
from tillguard.storage.layouts import Layout
from tillguard.storage.scratch import stage_table
from tillguard.storage.table_folder import DATA_FILE_PATTERN, TableFolder

Prune = Callable[[DataFrame], DataFrame]

_MERGE_EVERY_CHANGES = 16
_SMALL_FILE_BYTES = 16 << 20
_LISTED_KEYS = 4096
_KEY_TYPES = ("int", "bigint", "string")
# Small Parquet pages let a key lookup skip nearly all of a sorted file.
_ROWS_PER_PAGE = 1024


class StoredTable:
    """A table backed by a plain Parquet directory that contains only the current rows.

    Writes are copy-on-write: only files containing replaced rows are rewritten. The old files are
    then moved, so a DataFrame from ``read`` must be consumed or materialized before the next write.
    ``layout`` applies when the table is created or overwritten. Streaming jobs pass their
    ``stream`` id and each ``batch_id``, which makes writes idempotent across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None = None,
        stream: str | None = None,
    ):
        self._spark = spark
        self._new_layout = layout
        self._stream = stream
        self._folder = TableFolder(spark, path)

    def exists(self) -> bool:
        return "layout" in (self._folder.manifest or {})

    @property
    def layout(self) -> Layout:
        return (
            Layout(**self._notes["layout"])
            if self.exists()
            else self._new_layout or Layout()
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._notes["schema"])

    def read(self, condition: str | Column = "true") -> DataFrame:
        """Read the current rows matching ``condition``, which may use the partition column."""
        return self._scan.filter(condition).select(
            *map(_quote_identifier, self.schema.names)
        )

    def read_like(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Read a superset of the stored rows that match any of ``rows`` on all ``columns``.

        Partitions and pages that cannot contain a match are skipped.
        """
        return self.read(self._could_equal(rows, columns))

    def replace(self, rows: DataFrame) -> "StoredTable":
        """Overwrite the entire table with ``rows``."""
        return self._change(rows, None, self._new_layout or self.layout)

    def append(
        self, rows: DataFrame, batch_id: int | None = None, prune: Prune | None = None
    ) -> "StoredTable":
        """Append ``rows``. During compaction, ``prune`` may drop rows that are no longer needed."""
        if not self._has_batch(batch_id):
            self._change(
                self._in_columns(rows), [], self.layout, batch_id
            )._merge_if_due(prune)
        return self

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        batch_id: int | None = None,
        unchanging: Sequence[str] = (),
    ) -> "StoredTable":
        """Upsert ``rows`` by ``key``, which must be unique and non-null in ``rows``.

        ``unchanging`` lists columns that are immutable per key, to narrow the scan for matches.
        """
        if not self.exists() or self._has_batch(batch_id):
            return self.append(rows, batch_id)
        rows = stage_table(self._in_columns(rows))
        key = list(key)
        candidates = self._scan.filter(self._could_equal(rows, [*key, *unchanging]))
        keys = KeySet(rows, key, self.schema)
        files = _collect_distinct_files(
            keys.members(candidates.select(*key, self._file)), "_file"
        )
        anti_joined, passthrough = keys.others(self._rows_of(files))
        self._change(
            rows.unionByName(anti_joined),
            files,
            self.layout,
            batch_id,
            settled=passthrough,
        )
        return self._merge_if_due()

    def replace_where(self, rows: DataFrame, condition: str) -> "StoredTable":
        """Overwrite only the rows matching the SQL ``condition``, even if ``rows`` is empty."""
        rows = (
            self.layout.assign(rows)
            .filter(condition)
            .select(*map(_quote_identifier, rows.columns))
        )
        if not self.exists():
            return self.append(rows)
        files = _collect_distinct_files(self._scan.filter(condition), self._file)
        retained_rows = self._rows_of(files, expr(f"({condition}) IS NOT TRUE"))
        return self._change(
            self._in_columns(rows).union(retained_rows), files, self.layout
        )

    def compact(self, prune: Prune | None = None) -> "StoredTable":
        """Compact the small files in each partition where they span more than one commit."""
        small_files = self._scan.filter(
            f"_metadata.file_size < {_SMALL_FILE_BYTES}"
        ).select(
            *self.layout.columns,
            self._file,
            expr("split_part(_metadata.file_name, '-', 1) AS _age"),
        )
        partitions_to_compact = (
            small_files.groupBy(*self.layout.columns)
            .agg(
                collect_set("_file").alias("files"),
                expr("min(_age) < max(_age) AS is_mixed"),
            )
            .filter("is_mixed")
        )
        if files := _collect_distinct_files(partitions_to_compact, explode("files")):
            rows = self._rows_of(files)
            self._change(
                self._in_columns(prune(rows)) if prune else rows, files, self.layout
            )
        return self

    @property
    def _notes(self) -> dict:
        if not self.exists():
            raise InputError(f"No table is stored at {self._folder.path}.")
        return self._folder.manifest

    @cached_property
    def _scan(self) -> DataFrame:
        schema = self.schema
        for column in set(self.layout.columns) - set(schema.names):
            schema.add(column, "integer")
        return self._spark.read.schema(schema).parquet(
            self._folder.path, pathGlobFilter=DATA_FILE_PATTERN
        )

    @property
    def _file(self) -> Column:
        depth = len(self.layout.columns) + 1
        return substring_index("_metadata.file_path", "/", -depth).alias("_file")

    def _rows_of(self, files: list[str], condition: Column | bool = True) -> DataFrame:
        file_names = [file.rpartition("/")[2] for file in files]
        return self.read(is_one_of("_metadata.file_name", file_names) & condition)

    def _could_equal(self, rows: DataFrame, columns: Sequence[str]) -> Column:
        """Build a pushdown predicate from the partition values and the keys or their range."""
        layout, condition = self.layout, lit(True)
        lookup_values = rows.to(
            StructType([field for field in self.schema if field.name in columns])
        )
        partition_cols = layout.columns if layout.source in columns else []
        eligible_cols = [
            name
            for name, dtype in lookup_values.drop(*partition_cols).dtypes
            if dtype in _KEY_TYPES
        ]
        key_cols = [
            name for name in (*layout.order, *eligible_cols) if name in eligible_cols
        ][:1]
        if not partition_cols + key_cols:
            return condition
        lookup_values = (
            layout.assign(lookup_values) if partition_cols else lookup_values
        ).select(*partition_cols, *key_cols)
        distinct_rows = lookup_values.distinct().limit(_LISTED_KEYS + 1).collect()
        if len(distinct_rows) <= _LISTED_KEYS:
            for name in lookup_values.columns:
                condition &= is_one_of(name, {row[name] for row in distinct_rows})
            return condition
        summary = lookup_values.selectExpr(
            *(f"collect_set({name}) AS {name}" for name in partition_cols),
            *(f"array(min({name}), max({name})) AS {name}" for name in key_cols),
        ).first()
        for name in partition_cols:
            condition &= is_one_of(name, [None, *summary[name]])
        for name in key_cols:
            condition &= col(name).between(*summary[name]) | isnull(name)
        return condition

    def _has_batch(self, batch_id: int | None) -> bool:
        last_batch = self._notes["last_batch"] if self.exists() else None
        if batch_id is None or last_batch is None:
            return False
        if last_batch["stream"] != self._stream or last_batch["number"] > batch_id:
            raise SetupError(
                f"{self._folder.path} is ahead of its stream. Is the checkpoint lost?"
            )
        return last_batch["number"] == batch_id

    def _in_columns(self, rows: DataFrame) -> DataFrame:
        if not self.exists():
            return rows
        if missing_cols := [
            name for name in self.schema.names if name not in rows.columns
        ]:
            raise InputError(
                f"The rows for {self._folder.path} lack {', '.join(missing_cols)}."
            )
        return rows.to(self.schema)

    def _merge_if_due(self, prune: Prune | None = None) -> "StoredTable":
        return (
            self if self._folder.version % _MERGE_EVERY_CHANGES else self.compact(prune)
        )

    def _change(
        self,
        rows: DataFrame,
        files: list[str] | None,
        layout: Layout,
        batch_id: int | None = None,
        settled: DataFrame | None = None,
    ) -> "StoredTable":
        """Commit ``rows``, replacing ``files``, or the entire table if ``files`` is None.

        ``settled`` rows are read directly from those files and written back without a shuffle.
        """
        last_batch = self._notes["last_batch"] if self.exists() else None
        if batch_id is not None:
            last_batch = {"stream": self._stream, "number": batch_id}
        layout = layout.fitted_to(rows.columns)
        metadata = {
            "layout": asdict(layout),
            "schema": rows.schema.toNullable().jsonValue(),
        }
        rows = layout.assign(rows)
        # A full overwrite by month or version needs no rebalance: the input partitions are already
        # large, and there are few partition values.
        if files is not None or layout.is_by_key:
            rows = rows.hint("rebalance", *layout.columns)
        if settled is not None:
            rows = rows.unionByName(layout.assign(settled))
        if layout.order:
            rows = rows.sortWithinPartitions(*layout.columns, *layout.order)
        writer = rows.write.partitionBy(*layout.columns)
        if layout.order:
            writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        self._folder.change(
            writer.parquet, files, metadata | {"last_batch": last_batch}
        )
        vars(self).pop("_scan", None)
        return self


def _collect_distinct_files(rows: DataFrame, file: str | Column) -> list[str]:
    return [name for (name,) in rows.select(file).distinct().collect()]


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
