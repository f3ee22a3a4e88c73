"""Executor-side helpers to build and parse WARC 1.1 records (ISO 28500) and read them by byte range from shared storage."""

import base64
import gzip
import uuid
from collections import OrderedDict
from collections.abc import Mapping

import pyarrow as pa
from pyarrow import fs

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MAX_OPEN_FILES = 32


def compress(data: bytes) -> bytes:
    """Compress data into one gzip member. Members can be read independently or concatenated into a valid gzip file."""
    return gzip.compress(data, compresslevel=3, mtime=0)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts each WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tabulith\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record with the page's payload, or a revisit record without it if ``original`` is set."""
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["uri"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["uri"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not original:
        return _serialize_record(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["uri"], page["digest"]
        ),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(headers | revisit_headers, http_header)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a response or revisit record into its WARC headers and payload."""
    raw_header, _, body = record.partition(b"\r\n\r\n")
    version, *header_lines = raw_header.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in header_lines)
    content_length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or body[content_length:] != b"\r\n\r\n":
        raise ValueError(f"Not a whole WARC record: {record[:80]!r}")
    return headers, body[:content_length].partition(b"\r\n\r\n")[2]


def parse_payload_digest(headers: Mapping[str, str]) -> str:
    """Return the SHA-1 digest of the full payload from a record's headers, as a hex string."""
    return base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialize_record(headers: Mapping[str, object], content_block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(content_block)}\r\n\r\n".encode()
        + content_block
        + b"\r\n\r\n"
    )


class SharedFiles:
    """File access under a folder URI on any Arrow-supported file system, with an LRU cache of handles for range reads."""

    def __init__(self, uri: str) -> None:
        self._system, self._root = fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )
        self._open: OrderedDict[str, pa.NativeFile] = OrderedDict()

    def __enter__(self) -> "SharedFiles":
        return self

    def __exit__(self, *_: object) -> None:
        for file in self._open.values():
            file.close()

    def make_folder(self, path: str = "") -> None:
        """Create a folder if it does not exist. Defaults to the root folder."""
        self._system.create_dir(f"{self._root}/{path}")

    def create(self, path: str) -> pa.NativeFile:
        """Open a new file for writing."""
        self.make_folder(path.rpartition("/")[0])
        return self._system.open_output_stream(
            f"{self._root}/{path}", compression=None, buffer_size=2**20
        )

    def read_member(self, path: str, offset: int, length: int) -> bytes:
        """Read and decompress the gzip member at the given byte range of a file."""
        if path not in self._open:
            if len(self._open) == _MAX_OPEN_FILES:
                self._open.popitem(last=False)[1].close()
            self._open[path] = self._system.open_input_file(f"{self._root}/{path}")
        self._open.move_to_end(path)
        return gzip.decompress(self._open[path].read_at(length, offset))
