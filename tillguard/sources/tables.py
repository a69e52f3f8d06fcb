"""Parquet readers that validate inputs against a declared schema."""

import re
from collections.abc import Collection, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from tillguard.errors import InputError
from tillguard.functions.times import parse_time
from tillguard.schema import KEY_IDS, TRANSACTIONS
from tillguard.storage.files import Location
from tillguard.storage.scratch import create_scratch_folder
from tillguard.storage.stored_table import StoredTable

# For each declared type, the other stored types that can be converted to it losslessly.
# Timezone-aware timestamps are read as wall-clock time in UTC.
_COMPATIBLE_SOURCE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    keep_extra: bool = False,
    may_be_text: Collection[str] = (),
) -> DataFrame:
    """Read a Parquet file, a Parquet folder or a ``StoredTable``, with the columns of ``schema``.

    Column matching is case-insensitive. ``keep_extra`` retains extra columns found in any file.
    Customer and terminal ids, and the columns in ``may_be_text``, remain strings if stored as such.
    """
    may_be_text = [*may_be_text, *KEY_IDS.names]

    def resolve_schema(actual_schema: StructType) -> StructType:
        extra_fields = [
            field
            for field in actual_schema
            if keep_extra and field.name.lower() not in schema.names
        ]
        return StructType(
            [
                *_resolve_required_fields(actual_schema, schema, path, may_be_text),
                *extra_fields,
            ]
        )

    location = Location(spark, path)
    if not location.exists():
        raise InputError(f"The input {path} does not exist.")
    if location.is_folder() and (stored_table := StoredTable(spark, path)).exists():
        df = stored_table.read()
        return df.to(resolve_schema(df.schema))

    actual_schema = _read_parquet_schema(spark, path, every_file=keep_extra)
    if _find_missing_columns(actual_schema, schema):
        actual_schema = _read_parquet_schema(spark, path, every_file=True)
    return spark.read.schema(resolve_schema(actual_schema)).parquet(path)


def read_transactions(
    spark: SparkSession,
    path: str,
    *,
    keep_extra: bool = False,
    time_format: str | None = None,
) -> DataFrame:
    """Read labelled transactions, parsing string timestamps as ISO or a Spark datetime pattern."""
    df = read_table(
        spark, path, TRANSACTIONS, keep_extra=keep_extra, may_be_text=["tx_datetime"]
    )
    if df.schema["tx_datetime"].dataType == StringType():
        return df.withColumn("tx_datetime", parse_time(col("tx_datetime"), time_format))
    return df


def read_batch_folder(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the top-level ``.parquet`` files in ``folder`` as one table.

    Columns are matched by name, and are null for the rows of a file that lacks them.
    """
    if not Location(spark, folder).is_folder():
        raise InputError(f"The batch folder {folder} does not exist.")
    reader = spark.read.schema(schema).options(
        pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    df = exclude_subfolders(reader.parquet(folder), folder)
    if staging_dir := copy_underscore_prefixed_files(spark, folder, "*.parquet"):
        df = df.union(reader.parquet(staging_dir))
    if df.isEmpty():
        raise InputError(f"The batch folder {folder} holds no .parquet file with rows.")
    return df


def copy_underscore_prefixed_files(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Copy underscore-prefixed files, which Spark would skip, to a scratch folder.

    Each copy's name is prefixed with ``x``. Returns the folder path, or ``None`` if no files match.
    """
    source = Location(spark, folder)
    file_names = [name for name, _ in source.file_sizes(f"_{pattern}")]
    staging_dir = create_scratch_folder(spark, "underscored") if file_names else None
    for name in file_names:
        source.copy(name, Location(spark, f"{staging_dir}/x{name}"))
    return staging_dir


def exclude_subfolders(df: DataFrame, folder: str) -> DataFrame:
    """Exclude subfolders from a file scan. Spark prunes their files without opening them."""
    depth = len(re.findall("[^/]+", Location(df.sparkSession, folder).address()))
    return df.filter(f"regexp_count(_metadata.file_path, '[^/]+') = {depth + 1}")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores. Use before costly per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def require_columns(df: DataFrame, schema: StructType, source_name: str) -> None:
    """Raise ``InputError`` if ``df`` is missing any column in ``schema``."""
    _require_column_names(df.schema, schema, source_name)


def _read_parquet_schema(
    spark: SparkSession, path: str, every_file: bool
) -> StructType:
    try:
        return spark.read.option("mergeSchema", every_file).parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise InputError(f"The input {path} holds no Parquet files.") from error


def _find_missing_columns(actual: StructType, expected: StructType) -> list[str]:
    actual_names = {name.lower() for name in actual.names}
    return [name for name in expected.names if name not in actual_names]


def _require_column_names(
    actual: StructType, expected: StructType, source_name: str
) -> None:
    if missing := _find_missing_columns(actual, expected):
        raise InputError(
            f"Required columns are missing from {source_name}: {', '.join(missing)}."
        )


def _resolve_required_fields(
    actual: StructType, expected: StructType, path: str, may_be_text: Collection[str]
) -> Iterator[StructField]:
    _require_column_names(actual, expected, path)
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    for field in expected:
        actual_type = actual_types[field.name]
        expected_type = field.dataType.simpleString()
        if actual_type == expected_type or actual_type in _COMPATIBLE_SOURCE_TYPES.get(
            expected_type, ()
        ):
            yield field
        elif actual_type == "string" and field.name in may_be_text:
            yield StructField(field.name, StringType())
        else:
            raise InputError(
                f"Column {field.name} of {path} is {actual_type}, but must be {expected_type}."
            )
