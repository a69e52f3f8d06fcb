"""Serialize and parse WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import json
import re
import zlib
from datetime import datetime
from urllib.parse import quote

from tillguard.errors import InputError

GZIP_WBITS = 16 + zlib.MAX_WBITS

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_URL_CHARS = re.compile(r"[\s\x00-\x1f\x7f<>]")
_HOST_AND_PATH = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)([^#]*)")


def build_record(page: dict, captured_at: datetime) -> bytes:
    """Build a gzipped response, or a revisit with no payload if the page has an ``original``."""
    original = page["original"]
    payload = page["payload"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return zlib.compress(
        _build_headers("WARC/1.1", headers) + block + _BLANK_LINE, 1, GZIP_WBITS
    )


def parse_record(data: bytes) -> dict:
    """Parse the main header fields and the payload of a record, which may be gzipped."""
    record = zlib.decompress(data, GZIP_WBITS) if data.startswith(b"\x1f\x8b") else data
    start_line, headers, body = _parse_message(record)
    length = headers.get("content-length", "")
    if (
        not start_line.startswith("WARC/")
        or not length.isdecimal()
        or len(body) < int(length)
    ):
        raise InputError("These bytes are not a complete WARC record.")
    payload = body[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _parse_message(payload)
        if "chunked" in http_headers.get("transfer-encoding", "").lower():
            payload = _decode_chunked_body(payload)
    page_id = headers.get("warc-page-id", "")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "date": headers.get("warc-date"),
        "page_id": int(page_id) if re.fullmatch(r"-?[0-9]{1,19}", page_id) else None,
        "declared_digest": headers.get("warc-payload-digest"),
        "refers_to": headers.get("warc-refers-to"),
        "payload": payload,
    }


def format_index_line(
    page: dict, captured_at: datetime, filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ line with the SURT (reversed-host) URL key, timestamp and record location."""
    url = _target_uri(page["url"])
    host, path_and_query = _HOST_AND_PATH.match(url.lower()).groups()
    fields = {
        "url": url,
        "mime": "warc/revisit" if page["original"] else "text/html",
        "status": "200",
        "digest": f"sha1:{page['digest']}",
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    surt_key = f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}"
    return f"{surt_key} {captured_at:%Y%m%d%H%M%S} {json.dumps(fields)}\n"


def parse_index_line(line: bytes) -> tuple[str, int, int] | None:
    """Parse (filename, offset, length) from CDXJ or 11-field CDX; None for a header or blank."""
    if not line.strip() or line.startswith((b"!", b" CDX")):
        return None
    rest = line.split(b" ", 2)[-1]
    if rest.startswith(b"{"):
        fields = json.loads(rest)
        return fields["filename"], int(fields["offset"]), int(fields["length"])
    *_, length, offset, filename = rest.split()
    return filename.decode(), int(offset), int(length)


def _target_uri(url: str | None) -> str:
    return _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _build_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    start_line, *lines = header_block.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return start_line, {name.lower(): value.strip() for name, _, value in pairs}, body


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (line_end := body.find(b"\r\n", offset)) >= 0:
        length = int(body[offset:line_end].partition(b";")[0], 16)
        if length <= 0:
            break
        chunks.append(body[line_end + 2 : line_end + 2 + length])
        offset = line_end + length + 4
    return b"".join(chunks)
