"""All pages and archives in these tests are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import io
import zipfile
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from tillguard.errors import InputError
from tillguard.llm import queries, web_archives, zip_directory
from tillguard.session import create_small_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 7, 8, 12)


def read_archive_records(spark, archive_dir):
    archives = web_archives.list_archives(spark, str(archive_dir))
    return web_archives.read_records(web_archives.locate_records(archives))


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 10])
def test_zip_directory_reader_matches_standard_library(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "a": Random(1).randbytes(99),
        "é/b": b"xyz" * 2_000_000,
        "empty": b"",
        "c": b"tiny",
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.comment = (
            b"PK\x05\x06 looks like the end of a directory, but is a comment"
        )
        for name, content in contents.items():
            archive.writestr(
                name, content, zipfile.ZIP_DEFLATED if "/" in name else None
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from == 10)
    file = pa.BufferReader(buffer.getvalue())
    members = zip_directory.list_members(file)
    assert {
        m.name: b"".join(zip_directory.stream_member(file, m)) for m in members
    } == contents
    with pytest.raises(InputError, match="checksum"):
        list(zip_directory.stream_member(file, members[0]._replace(crc32=1)))
    for length in (0, 5, 200):
        with pytest.raises(InputError, match="no ZIP directory"):
            zip_directory.list_members(pa.BufferReader(buffer.getvalue()[:length]))


def test_payloads_round_trip_across_multiple_archives(spark, tmp_path):
    htmls = [
        "\r\n\r\nWARC/1.1\r\n",
        "é🙂\0",
        Random(1).randbytes(1_500_000).hex(),
        *"abcdefgh",
    ]
    rows = [
        (page_id, f"https://a.test/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    edge_case_rows = [
        (None, None, None),
        (-1, "https://a.test/a b\r\nWARC-Type: x", ""),
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows + edge_case_rows, PAGES_SCHEMA)
    ).coalesce(1)
    archive_dir = tmp_path / "with space"
    written = web_archives.write_archives(
        pages_df, str(archive_dir), NOON, package_bytes=2000
    ).collect()
    assert len(written) > 2 and sum(row.records for row in written) == len(
        rows + edge_case_rows
    )
    for archive_path in archive_dir.glob("*.wacz"):
        warc = gzip.decompress(
            zipfile.ZipFile(archive_path).read("archive/data.warc.gz")
        )
        assert warc.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")

    (archive_dir / "left by a lost task.wacz").write_bytes(archive_path.read_bytes())
    expected = [(page_id, url, html.encode()) for page_id, url, html in rows]
    expected += [
        (None, "about:blank", b""),
        (-1, "https://a.test/a%20b%0D%0AWARC-Type:%20x", b""),
    ]
    assert_same_rows(
        read_archive_records(spark, archive_dir).select("page_id", "url", "payload"),
        expected,
    )


def test_large_duplicate_payloads_become_revisit_records_of_max_id(
    spark, tmp_path, at_any_size
):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (page_id, "https://a.test/", large_html)
        for page_id in [*range(40), 39, 2, None]
    ]
    rows += [
        (50, None, small_html),
        (51, None, small_html),
        (52, "u", None),
        (53, "u", large_html + "!"),
    ]
    create_small_df(spark, rows, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 39)
            if html == large_html and page_id != 39
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_reads_third_party_archives_and_reports_corruption(spark, tmp_path):
    http_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    http_response += b"2\r\nhe\r\n3;x\r\nllo\r\n0\r\n\r\n"
    warc_header = (
        b"WARC/1.0\r\nwarc-type: response\r\ncontent-type: application/http\r\n"
    )
    record = warc_header + b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (
        len(http_response),
        http_response,
    )
    locations = [(len(record), 0, "a.warc"), (20, 3, "a.warc"), (9, 0, "missing.warc")]
    cdx_lines = [" CDX N b a m s k r M S V g\n"]
    cdx_lines += [
        "k 1 u m 200 d - - {} {} {}\n".format(*location) for location in locations
    ]
    with zipfile.ZipFile(tmp_path / "good.wacz", "w") as archive:
        archive.writestr(
            "indexes/a.cdx.gz", b"".join(map(gzip.compress, map(str.encode, cdx_lines)))
        )
        archive.writestr("archive/a.warc", record)
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "good.wacz").read_bytes()[:-30])
    rows = read_archive_records(spark, tmp_path).collect()
    assert [row.payload for row in rows if not row.error] == [b"hello"]
    corrupt_archives = sorted(Path(row.archive).name for row in rows if row.error)
    assert corrupt_archives == ["cut.wacz", "good.wacz", "good.wacz"]


def test_empty_table_produces_no_records(spark, tmp_path):
    create_small_df(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
