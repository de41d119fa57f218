"""Test lossless round trips through WARC files and their index. Pages and URLs are synthetic."""

import gzip
import re
from collections import Counter

import pytest

from stockloom.llm.capture_index import url_key
from stockloom.llm.warc_records import PageKey, decode_record, encode_record
from stockloom.llm.web_archive import fetch_captures, write_archive
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import generate_text, with_extra_columns

PAGE_SCHEMA = "page_id long, url string, html string"
HOT_HOST_URL = "https://busy.example.org/"

ROWS = [
    (n, f"http://s{n % 7}.example.com/{n}", generate_text(n, 30)) for n in range(60)
]
ROWS += [(n, HOT_HOST_URL, "the same") for n in range(100, 140)]
ROWS += [(200, None, None), (201, "", "")]
ROWS += [(202, "http://é.example/a b\r\nX: y", "\r\n\r\nWARC/1.1")]
ROWS += [
    (None, "no-id", "é\0"),
    *[(203, "twice", "<p>")] * 2,
    (204, "long", generate_text(0, 200_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web") / "100% archive"
    pages_df = with_extra_columns(
        make_df(spark, PAGE_SCHEMA, ROWS), "payload", "content", "original"
    )
    write_archive(pages_df, str(path), file_bytes=2000, block_lines=4)
    return path


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://WWW.Example.com:443/A?b=2&a=1#top", "com,example)/A?a=1&b=2"),
        ("http://me@blog.example.org:8080", "org,example,blog:8080)/"),
        ("example.net/a b", "net,example)/a%20b"),
    ],
)
def test_url_key_reverses_host(url, key):
    assert url_key(url) == key


def test_all_payloads_round_trip(spark, archive, as_on_a_cluster):
    captures_df = fetch_captures(
        str(archive), make_df(spark, PAGE_SCHEMA, ROWS + [(1, "unknown", "")])
    )
    original_ids = {n: 139 for n in range(100, 139)} | {200: 201}
    expected = [
        (
            n,
            "revisit" if n in original_ids else "response",
            original_ids.get(n),
            (html or "").encode(),
        )
        for n, _, html in ROWS
    ]
    actual = collect_sorted(
        captures_df, "page_id", "record_type", "refers_to", "payload"
    )
    assert Counter(actual) == Counter(expected)


def test_records_are_read_in_parallel(spark, archive):
    captures_df = fetch_captures(str(archive), make_df(spark, PAGE_SCHEMA, ROWS))
    num_partitions = captures_df.rdd.getNumPartitions()
    assert (
        num_partitions == spark.sparkContext.defaultParallelism
        and captures_df.count() == len(ROWS)
    )


def test_duplicate_page_key_with_different_html_keeps_both_payloads(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [
            (1, HOT_HOST_URL, "copy"),
            (1, HOT_HOST_URL, "own"),
            (2, HOT_HOST_URL, "copy"),
        ],
    )
    write_archive(pages_df, str(tmp_path))
    actual = collect_sorted(
        fetch_captures(str(tmp_path), pages_df), "page_id", "refers_to", "payload"
    )
    assert actual == [(1, None, b"own"), (1, 2, b"copy"), (2, None, b"copy")]


def test_url_lookup_returns_all_captures_across_index_blocks(spark, archive):
    urls = [
        "http://www.busy.example.org",
        HOT_HOST_URL,
        "http://s1.example.com/1",
        "http://a.a/",
        "zzz",
    ]
    captures_df = fetch_captures(str(archive), make_df(spark, "url string", zip(urls)))
    assert collect_sorted(captures_df, "page_id") == list(zip([1, *range(100, 140)]))


def test_files_are_valid_warc_and_block_index_is_sparse(archive):
    record_type_counts = Counter()
    for file in archive.glob("records/*.warc.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            header, data = data.split(b"\r\n\r\n", 1)
            length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n") and data[length:][:4] == b"\r\n\r\n"
            )
            record_type_counts[re.search(rb"WARC-Type: (\w+)", header)[1]] += 1
            data = data[length + 4 :]
    assert record_type_counts == {b"revisit": 40, b"response": len(ROWS) - 40}

    shards = [
        gzip.decompress(f.read_bytes()).splitlines() for f in archive.glob("index/*.gz")
    ]
    assert all(lines == sorted(lines) for lines in shards) and sum(
        map(len, shards)
    ) == len(ROWS)
    entry_count = sum(
        len(file.read_text().splitlines()) for file in archive.glob("index/*.idx")
    )
    assert entry_count < len(ROWS) / 3


def test_small_payloads_are_not_deduplicated_and_url_can_span_shards(
    spark, tmp_path, as_on_a_cluster
):
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(n, HOT_HOST_URL, "ab"[: 1 + n % 2]) for n in range(40)]
    )
    write_archive(pages_df, str(tmp_path), min_revisit_bytes=2)
    captures_df = fetch_captures(str(tmp_path), pages_df.select("url"))
    assert len(list(tmp_path.glob("index/*.idx"))) > 4
    assert Counter(collect_sorted(captures_df, "refers_to")) == {(None,): 21, (39,): 19}


def test_empty_archive_returns_no_captures_and_is_not_overwritten(spark, tmp_path):
    write_archive(make_df(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert fetch_captures(
        str(tmp_path), make_df(spark, PAGE_SCHEMA, ROWS[:1])
    ).isEmpty()
    with pytest.raises(FileExistsError):
        write_archive(make_df(spark, PAGE_SCHEMA, ROWS), str(tmp_path))


def test_revisit_record_stores_digest_without_payload():
    page = PageKey(1, "http://a.example/")
    original = PageKey(2, "http://b.example/")
    record = decode_record(
        encode_record(page, b"abc", "2024-01-01T00:00:00Z", original)
    )
    assert record == (page, "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5", b"", original)
