"""Encode and decode WARC 1.1 response and revisit records, one gzip member per record."""

import base64
import gzip
import hashlib
import uuid
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


class PageKey(NamedTuple):
    """The key identifying a capture. Either field may be ``None``."""

    page_id: int | None
    url: str | None


class WarcRecord(NamedTuple):
    """A decoded record. A revisit has no payload and refers to the ``original`` that stores it."""

    page: PageKey
    digest: str
    payload: bytes
    original: PageKey | None


def target_uri(url: str | None) -> str:
    """Percent-encode the URL as header-safe ASCII, with no spaces or line breaks."""
    return quote(url or "about:blank", safe=_URI_CHARACTERS)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    page: PageKey, payload: bytes, date: str, original: PageKey | None = None
) -> bytes:
    """Encode a response record, or a revisit if given the ``original`` capture of the payload."""
    digest = payload_digest(payload)

    def build_record_id(key: PageKey) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{key.url} {key.page_id} {digest}').urn}>"

    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{http_headers}Content-Length: {len(payload)}".encode() + _BLANK_LINE
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = build_record_id(original)
        headers["WARC-Refers-To-Target-URI"] = target_uri(original.url)
        headers["WARC-Refers-To-Date"] = date
        headers["Refers-To-Page-ID"] = original.page_id
    else:
        block += payload
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = len(block)
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def decode_record(member: bytes) -> WarcRecord:
    """Decode a WARC record from a single gzip member."""
    header_bytes, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("Not a WARC record")
    headers = dict(line.split(": ", 1) for line in lines)

    def parse_page_key(id_header: str, uri_header: str) -> PageKey:
        return PageKey(
            int(headers[id_header]) if id_header in headers else None,
            headers[uri_header],
        )

    is_revisit = headers["WARC-Type"] == "revisit"
    return WarcRecord(
        parse_page_key("Page-ID", "WARC-Target-URI"),
        headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2],
        (
            parse_page_key("Refers-To-Page-ID", "WARC-Refers-To-Target-URI")
            if is_revisit
            else None
        ),
    )
