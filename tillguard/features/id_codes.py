"""Ordinal encoding of customer and terminal ids."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillguard.features.keys import KEY_COLUMNS, KEY_KINDS, KeyKind, common_id_type
from tillguard.functions.values import is_one_of
from tillguard.operators.joins import lookup
from tillguard.operators.numbering import number_rows
from tillguard.session import concurrently
from tillguard.storage.layouts import Layout
from tillguard.storage.stored_table import StoredTable

UNKNOWN_CODE = -1

_LISTED_KEYS = 4096


@dataclass(frozen=True)
class IdCodes:
    """One ``key_id`` to ``code`` lookup table per key kind. Codes are consecutive from 0."""

    tables: Mapping[KeyKind, DataFrame]

    @classmethod
    def in_sorted_order(cls, df: DataFrame) -> "IdCodes":
        """Encode non-null ids in ascending order: numbers by value, strings by code point."""
        return cls.of_distinct({kind: _distinct_ids(df, kind) for kind in KEY_KINDS})

    @classmethod
    def for_training(cls, transactions: DataFrame) -> "IdCodes":
        """Build training codes in sorted id order, treating null numeric ids as 0."""
        return cls.in_sorted_order(_fill_missing_ids(transactions))

    @classmethod
    def of_distinct(cls, ids: Mapping[KeyKind, DataFrame]) -> "IdCodes":
        """Encode each kind's distinct, non-null ``key_id`` values in ascending order."""
        spark = ids[KEY_KINDS[0]].sparkSession
        return cls._per_kind(
            spark, lambda kind: number_rows(ids[kind], ["key_id"], "code")
        )

    @classmethod
    def in_first_seen_order(cls, transactions: DataFrame) -> "IdCodes":
        """Encode non-null ids in order of their first transaction. Later rows never change a code."""

        def build_table(kind: KeyKind) -> DataFrame:
            first_seen = (
                transactions.filter(f"{kind.id_column} IS NOT NULL")
                .groupBy(col(kind.id_column).alias("key_id"))
                .agg(expr("min(struct(tx_datetime, transaction_id)) AS first_row"))
            )
            return number_rows(first_seen, ["first_row"], "code").drop("first_row")

        return cls._per_kind(transactions.sparkSession, build_table)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IdCodes":
        return cls(
            {kind: _get_code_table(spark, path, kind).read() for kind in KEY_KINDS}
        )

    @classmethod
    def extend_saved(cls, path: str, transactions: DataFrame) -> "IdCodes":
        """Append codes for new ids in ascending order, leaving existing codes unchanged."""
        spark = transactions.sparkSession
        filled_df = _fill_missing_ids(transactions)

        def extend_table(kind: KeyKind) -> DataFrame:
            code_table = _get_code_table(spark, path, kind)
            existing_codes = code_table.read()
            new_ids = _distinct_ids(filled_df, kind).join(
                existing_codes, "key_id", "left_anti"
            )
            new_codes = number_rows(
                new_ids, ["key_id"], "code", start=existing_codes.count()
            )
            return code_table.append(new_codes).read()

        return cls._per_kind(spark, extend_table)

    def save(self, spark: SparkSession, path: str) -> "IdCodes":
        """Write both tables under ``path``, overwriting existing ones, and return the saved codes."""
        return self._per_kind(
            spark,
            lambda kind: _get_code_table(spark, path, kind)
            .replace(self.tables[kind])
            .read(),
        )

    def encode(
        self, df: DataFrame, row_id: str, missing: int | None = UNKNOWN_CODE
    ) -> DataFrame:
        """Add both encoded id columns, using ``missing`` for null or unknown ids."""
        encoded_df = df
        for kind, table in self.tables.items():
            codes = table.withColumnsRenamed(
                {"key_id": kind.id_column, "code": kind.code_column}
            )
            encoded_df = lookup(
                encoded_df, codes, [kind.id_column], spread_by=row_id, outline=df
            )
        if missing is None:
            return encoded_df
        return encoded_df.fillna(missing, [kind.code_column for kind in self.tables])

    def recode(self, features: DataFrame) -> DataFrame:
        """Re-encode the ids in ``features``, replacing the existing code columns."""
        unencoded_df = features.drop(*(kind.code_column for kind in KEY_KINDS))
        return self.encode(_fill_missing_ids(unencoded_df), "transaction_id")

    def of_keys(self, keyed_df: DataFrame) -> "IdCodes":
        """Filter codes to the keys in ``keyed_df`` to prune reads, or return all if too many keys."""
        keys = (
            keyed_df.select(*KEY_COLUMNS)
            .dropna()
            .distinct()
            .limit(_LISTED_KEYS + 1)
            .collect()
        )
        if len(keys) > _LISTED_KEYS:
            return self
        ids = {
            kind: [row.key_id for row in keys if row.key_kind == kind.name]
            for kind in KEY_KINDS
        }
        predicates = {
            kind: is_one_of("key_id", key_ids) for kind, key_ids in ids.items()
        }
        return IdCodes(
            {
                kind: table.filter(predicates[kind])
                for kind, table in self.tables.items()
            }
        )

    def id_type(self, kind: KeyKind) -> str:
        return dict(self.tables[kind].dtypes)["key_id"]

    def stacked(self) -> DataFrame:
        """Union both lookup tables, adding a ``key_kind`` column."""
        common_type = common_id_type(map(self.id_type, KEY_KINDS))
        tables = (
            table.selectExpr(
                f"'{kind.name}' AS key_kind", f"{common_type}(key_id) AS key_id", "code"
            )
            for kind, table in self.tables.items()
        )
        return reduce(DataFrame.union, tables)

    @classmethod
    def _per_kind(
        cls, spark: SparkSession, build_table: Callable[[KeyKind], DataFrame]
    ) -> "IdCodes":
        tables = concurrently(
            spark, *(partial(build_table, kind) for kind in KEY_KINDS)
        )
        return cls(dict(zip(KEY_KINDS, tables, strict=True)))


def id_or_zero(df: DataFrame, kind: KeyKind) -> str:
    """Return SQL for the id to encode. Null numeric ids become 0; null string ids stay null."""
    id_type = dict(df.dtypes)[kind.id_column]
    return (
        kind.id_column
        if id_type == "string"
        else f"coalesce({kind.id_column}, {id_type}(0))"
    )


def _fill_missing_ids(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {kind.id_column: expr(id_or_zero(df, kind)) for kind in KEY_KINDS}
    )


def _distinct_ids(df: DataFrame, kind: KeyKind) -> DataFrame:
    return df.selectExpr(f"{kind.id_column} AS key_id").dropna().distinct()


def _get_code_table(spark: SparkSession, path: str, kind: KeyKind) -> StoredTable:
    return StoredTable(spark, f"{path}/{kind.name}", Layout(order=["key_id"]))
