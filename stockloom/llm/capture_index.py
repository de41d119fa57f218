"""A two-level web archive index: sorted lines in compressed blocks, plus a block index.

Each line is ``url_key page_id file offset length``. The sorted lines are split into shards, and
each shard into gzip blocks. A shard's block index stores only the first line and byte range of each
block, so a lookup takes two binary searches and one range read.
"""

import gzip
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import islice

from stockloom.llm.task_files import TaskFiles
from stockloom.llm.warc_records import PageKey, target_uri

_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)", re.I
)
_HOST = re.compile(r"(?:www\d*\.)?(.*?)\.?(?::(?:80|443)|(:\d+))?$")
_MAX_OPEN_SHARDS = 64


def url_key(url: str | None) -> str:
    """Return a SURT-style key that sorts pages by domain, such as ``org,example,blog)/a?x=1&y=2``.

    The scheme, user info, ``www``, default port, fragment and query parameter order are ignored.
    """
    authority, path, query = _URL.match(target_uri(url)).groups()
    host, port = _HOST.match(authority.lower()).groups("")
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){path or '/'}{sorted_query}"


def capture_key(page: PageKey) -> str:
    """Return the prefix shared by all index lines for a page."""
    return f"{url_key(page.url)} {'-' if page.page_id is None else page.page_id} "


def write_shard(
    files: TaskFiles, lines: Iterable[str], lines_per_block: int
) -> Iterator[tuple[str, str]]:
    """Write sorted lines as a shard and yield its first line and name. Empty input is a no-op."""
    lines = iter(lines)
    if block := list(islice(lines, lines_per_block)):
        first_line = block[0]
        name = f"index/{uuid.uuid4().hex}"
        block_index = []
        with files.create(f"{name}.cdx.gz") as out:
            while block:
                member = gzip.compress(
                    "".join(f"{line}\n" for line in block).encode(), mtime=0
                )
                block_index.append(f"{block[0]}\t{out.tell()}\t{len(member)}\n")
                out.write(member)
                block = list(islice(lines, lines_per_block))
        with files.create(f"{name}.idx") as out:
            out.write("".join(block_index).encode())
        yield first_line, name


class IndexReader:
    """Looks up index lines, given a sorted sequence of (first line, shard name) pairs."""

    def __init__(self, files: TaskFiles, shards: Sequence[tuple[str, str]]) -> None:
        self._files, self._shards = files, shards
        self._entries = lru_cache(_MAX_OPEN_SHARDS)(self._read_entries)

    def locate(self, prefix: str) -> Iterator[tuple[str, int, int]]:
        """Yield (file, offset, length) for each record whose index line starts with ``prefix``."""
        for _, shard in _find_entries_for_prefix(self._shards, prefix):
            for _, offset, length in _find_entries_for_prefix(
                self._entries(f"{shard}.idx"), prefix
            ):
                block = self._entries(f"{shard}.cdx.gz", int(offset), int(length))
                for (line,) in _find_entries_for_prefix(block, prefix):
                    if line.startswith(prefix):
                        name, start, size = line.split(" ")[2:]
                        yield name, int(start), int(size)

    def _read_entries(self, name: str, *byte_range: int) -> list[tuple[str, ...]]:
        data = self._files.read(name, *byte_range)
        lines = (
            (gzip.decompress(data) if name.endswith(".gz") else data)
            .decode()
            .splitlines()
        )
        return [tuple(line.split("\t")) for line in lines]


def _find_entries_for_prefix(entries: Sequence[tuple], prefix: str) -> Sequence[tuple]:
    """Binary-search entries sorted by first line for those that may contain a prefix match."""
    start, stop = (
        bisect_left(entries, (bound,)) for bound in (prefix, prefix + "\x7f")
    )
    return entries[max(0, start - 1) : stop]
