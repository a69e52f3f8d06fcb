"""Read and write WACZ web archives: ZIP packages of WARC members and their CDXJ indexes.

Packages are never extracted. The ZIP directory gives the offset of each stored WARC member, the
index gives the offset of each record in that member, and tasks read only those byte ranges. Tasks
open files through PyArrow, so archives can be stored on a shared disk, HDFS, S3 or GCS.
"""

import hashlib
import json
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import batched, chain, groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillguard.errors import InputError
from tillguard.llm import warc_records, zip_directory
from tillguard.llm.text import to_valid_utf8, iter_text_chunks
from tillguard.operators.joins import lookup
from tillguard.storage.files import Location
from tillguard.storage.scratch import stage_table

_PACKAGE_MANIFEST = "packages.parquet"
_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_ENTRIES_SCHEMA = "archive string, offset bigint, length bigint, error string"
_RECORDS_SCHEMA = """archive string, offset bigint, record_id string, record_type string, url string,
    date string, page_id bigint, declared_digest string, refers_to string, payload binary,
    error string"""
# Records that start in the same byte range of this size are coalesced into one read.
_RANGE_READ_BYTES = 1 << 20
_CORRUPTION_ERRORS = (InputError, ValueError, KeyError, zlib.error)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 128 << 20,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the largest
    id become responses and the rest become revisits. Null HTML is an empty payload, a null URL is
    written as ``about:blank``, a null id sorts lowest, and other columns are ignored.
    ``captured_at`` is in UTC.

    Returns a manifest with each package's ``archive`` URI and ``records`` count. Spark commits it
    next to the packages, so orphan files from failed or retried tasks are never read.
    """
    spark = pages.sparkSession
    output_dir = Location(spark, output_dir).address()
    records = (
        pages.select(
            col("page_id").cast("bigint").alias("page_id"),
            make_valid_utf8("url").alias("url"),
            to_valid_utf8("html").cast("binary").alias("payload"),
        )
        .withColumn("digest", sha1("payload"))
        .withColumn("record_id", _record_id())
    )
    originals = stage_table(
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            expr("max(struct(page_id, record_id, url)) AS original"),
            F.count("*").alias("rows"),
        )
        .where("rows > 1")
        .drop("rows")
    )
    joined_df = lookup(records, originals, ["digest"], spread_by="page_id").withColumn(
        "original", expr("IF(original.page_id <=> page_id, NULL, original)")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_chunks(batch["payload"])
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for first_row in rows:
            archive = f"{output_dir}/{uuid4().hex}.wacz"
            count = _write_package(
                archive, chain([first_row], rows), captured_at, package_bytes
            )
            yield pa.record_batch({"archive": [archive], "records": [count]})

    manifest_df = joined_df.mapInArrow(
        write_partition, "archive string, records bigint"
    )
    manifest_df.write.parquet(f"{output_dir}/{_PACKAGE_MANIFEST}")
    return list_archives(spark, output_dir)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List ``archive`` URIs from a directory's manifest, falling back to all ``*.wacz`` files."""
    if Location(spark, f"{path}/{_PACKAGE_MANIFEST}").exists():
        return spark.read.parquet(f"{path}/{_PACKAGE_MANIFEST}")
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.select(col("path").alias("archive"))


def locate_records(archives: DataFrame) -> DataFrame:
    """Return the ``archive``, ``offset`` and ``length`` of every indexed record.

    A corrupt package, or a record in a missing or ZIP-compressed member, produces a row with an
    ``error`` instead. Null URIs are skipped and duplicate URIs are read once.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ENTRIES_SCHEMA))

    def read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = chain.from_iterable(batch["archive"].to_pylist() for batch in batches)
        for entries in batched(
            chain.from_iterable(map(_read_index_entries, uris)), 10_000
        ):
            yield pa.RecordBatch.from_pylist(list(entries), schema)

    num_partitions = archives.sparkSession.sparkContext.defaultParallelism
    uris = (
        archives.select("archive")
        .dropna()
        .repartition(num_partitions, "archive")
        .distinct()
    )
    return uris.mapInArrow(read_indexes, _ENTRIES_SCHEMA)


def read_records(entries: DataFrame) -> DataFrame:
    """Read the records for ``entries``, which may be any subset of the ``locate_records`` output.

    Large packages are split across tasks. A record that cannot be parsed has an ``error`` and null
    fields. A revisit has an empty ``payload``; its ``refers_to`` is the ``record_id`` of the
    response that contains the payload.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for archive, archive_entries in groupby(rows, lambda row: row["archive"]):
            with _open(archive) as file:
                for _, range_entries in groupby(
                    archive_entries, lambda row: row["stretch"]
                ):
                    for chunk in batched(range_entries, 10_000):
                        yield pa.RecordBatch.from_pylist(
                            _read_record_range(file, chunk), schema
                        )

    # Entries are much smaller than their records, so AQE must not coalesce these partitions.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        entries.selectExpr(
            "archive",
            "offset",
            "length",
            "error",
            f"offset DIV {_RANGE_READ_BYTES} AS stretch",
        )
        .repartition(num_partitions, "archive", "stretch")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, _RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``original``: a struct of ``columns`` from the response a revisit refers to, or null."""
    records = stage_table(records.drop("original"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    originals = stage_table(
        records.where(~is_revisit)
        .select(col("record_id").alias("refers_to"), struct(*columns).alias("original"))
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    resolved = lookup(revisits, originals, ["refers_to"], spread_by="record_id")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _record_id() -> Column:
    """Build a deterministic name-based UUID, so record ids are stable across task retries."""
    digest = md5(to_json(struct("page_id", "url", "digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(archive: str) -> pa.NativeFile:
    filesystem, path = _file_system(archive)
    return filesystem.open_input_file(path)


def _write_package(
    archive: str, pages: Iterator[dict], captured_at: datetime, target_bytes: int
) -> int:
    """Write pages until the records and index reach ``target_bytes``; return the record count."""
    filesystem, path = _file_system(archive)
    filesystem.create_dir(posixpath.dirname(path))
    lines = []
    offset = 0
    index_bytes = 0
    digest = hashlib.sha256()
    with filesystem.open_output_stream(path) as file, zipfile.ZipFile(
        file, "w"
    ) as package:
        with package.open(_WARC_MEMBER, "w", force_zip64=True) as member:
            for page in pages:
                record = warc_records.build_record(page, captured_at)
                member.write(record)
                digest.update(record)
                location = posixpath.basename(_WARC_MEMBER), offset, len(record)
                lines.append(
                    warc_records.format_index_line(
                        page, captured_at, *location
                    ).encode()
                )
                offset, index_bytes = offset + len(record), index_bytes + len(lines[-1])
                if offset + index_bytes >= target_bytes:
                    break
        index = b"".join(sorted(lines))
        resources = [
            _resource_descriptor(_WARC_MEMBER, digest.hexdigest(), offset),
            _resource_descriptor(
                _INDEX_MEMBER, hashlib.sha256(index).hexdigest(), len(index)
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(_INDEX_MEMBER, index, zipfile.ZIP_DEFLATED, compresslevel=1)
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(lines)


def _resource_descriptor(member: str, sha256: str, size: int) -> dict:
    name = posixpath.basename(member)
    return {"name": name, "path": member, "hash": f"sha256:{sha256}", "bytes": size}


def _read_index_entries(archive: str) -> Iterator[dict]:
    with _open(archive) as file:
        try:
            members = zip_directory.list_members(file)
            stored_warcs = {
                posixpath.basename(info.name): (
                    zip_directory.data_offset(file, info),
                    info,
                )
                for info in members
                if info.method == zip_directory.STORED and ".warc" in info.name
            }
            for name, offset, length in _iter_record_locations(file, members):
                start, member = stored_warcs.get(posixpath.basename(name), (0, None))
                if member and 0 <= offset < offset + length <= member.stored_bytes:
                    yield {
                        "archive": archive,
                        "offset": start + offset,
                        "length": length,
                    }
                else:
                    yield {
                        "archive": archive,
                        "error": f"No stored {name} has byte {offset}.",
                    }
        except _CORRUPTION_ERRORS as error:
            yield {"archive": archive, "error": str(error)}


def _iter_record_locations(
    file: pa.NativeFile, members: list[zip_directory.Member]
) -> Iterator[tuple]:
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if not indexes:
        raise InputError("The package has no index.")
    for index in indexes:
        chunks = zip_directory.stream_member(file, index)
        if index.name.endswith(".gz"):
            chunks = zip_directory.inflate(chunks, warc_records.GZIP_WBITS)
        yield from filter(None, map(warc_records.parse_index_line, _iter_lines(chunks)))


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_record_range(file: pa.NativeFile, entries: tuple[dict, ...]) -> list[dict]:
    start = entries[0]["offset"]
    if start is None:
        return list(entries)
    data = file.read_at(
        max(row["offset"] + row["length"] for row in entries) - start, start
    )
    records = []
    for entry in entries:
        pos = entry["offset"] - start
        try:
            records.append(
                entry | warc_records.parse_record(data[pos : pos + entry["length"]])
            )
        except _CORRUPTION_ERRORS as error:
            records.append(entry | {"error": str(error)})
    return records
