"""Write pages to WARC files with a capture index, and fetch them by URL.

Each task attempt writes uniquely named files. Only files referenced by the tables that Spark commits
belong to the archive, so orphan files from failed or duplicate attempts are never read.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.batches import map_partition_rows
from stockloom.llm.capture_index import IndexReader, capture_key, url_key, write_shard
from stockloom.llm.keys import join_aggregate
from stockloom.llm.task_files import TaskFiles
from stockloom.llm.warc_records import (
    PageKey,
    decode_record,
    encode_record,
    payload_digest,
)
from stockloom.operators.lookups import split_join_candidates
from stockloom.sources.markers import absolute_path, path_exists
from stockloom.sources.scratch import materialize_as_parquet

FILE_BYTES = 1 << 30
BLOCK_LINES = 512
_NEARBY_BYTES = 1 << 16
_TASK_BYTES = 1 << 25
_SHARDS_SCHEMA = "first_line string, name string"
_CAPTURES_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload binary"
)


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write a new archive at ``path`` with one record per row of ``page_id``, ``url``, ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a
    response and the others are revisits of it. Null html becomes an empty payload, a null URL
    becomes ``about:blank`` and a null id sorts lowest. Duplicate rows each get a record, all of the
    same type. Other columns are ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    uri = absolute_path(spark, path)
    if path_exists(spark, f"{uri}/shards"):
        raise FileExistsError(f"{path} already holds an archive")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_records(rows: Iterator[tuple]) -> Iterator[tuple[str]]:
        for first_row in rows:
            file_name = f"records/{uuid.uuid4().hex}.warc.gz"
            with TaskFiles(uri).create(file_name) as out:
                for page, html, original in chain([first_row], rows):
                    page, original = PageKey(**page), original and PageKey(**original)
                    member = encode_record(page, html, date, original)
                    yield (
                        f"{capture_key(page)}{file_name} {out.tell()} {len(member)}",
                    )
                    out.write(member)
                    if out.tell() >= file_bytes:
                        break

    def write_index(rows: Iterator[tuple[str]]) -> Iterator[tuple[str, str]]:
        return write_shard(TaskFiles(uri), (line for (line,) in rows), block_lines)

    index_lines_df = map_partition_rows(
        _mark_duplicate_payloads(pages, min_revisit_bytes), write_records, "line string"
    )
    # Index lines are unique, so even the captures of a single URL are spread across shards.
    sorted_df = materialize_as_parquet(index_lines_df, "captures").orderBy("line")
    map_partition_rows(sorted_df, write_index, _SHARDS_SCHEMA).write.parquet(
        f"{uri}/shards"
    )


def _mark_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``payload`` and the ``original`` it duplicates, if any."""
    payloads_df = pages.select(
        F.struct(F.col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
    digests_df = materialize_as_parquet(
        payloads_df.filter(F.length("payload") >= min_bytes).select(
            "page", content_hash
        ),
        "digests",
    )
    digest_counts_df = digests_df.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*")
    )
    duplicates_df = (
        digest_counts_df.toDF("content", "original", "n").filter("n > 1").drop("n")
    )
    revisits_df = join_aggregate(digests_df, duplicates_df, "content").filter(
        "page != original"
    )
    revisits_df = materialize_as_parquet(revisits_df.distinct(), "revisits")
    # Rehash only the revisit candidates. The hash distinguishes payloads that share a page key.
    candidates_df, unmatched_df = split_join_candidates(
        payloads_df, revisits_df, "page"
    )
    joined_df = candidates_df.select("*", content_hash).join(
        revisits_df, ["page", "content"], "left"
    )
    return joined_df.drop("content").unionByName(unmatched_df, allowMissingColumns=True)


def fetch_captures(path: str, lookup_keys: DataFrame) -> DataFrame:
    """Look up pages in the index and read their records by byte range.

    ``lookup_keys`` has a ``url`` and an optional ``page_id`` column; without the latter, all
    captures of each URL are returned. Keys are deduplicated, and unknown pages return no rows.
    Revisits are resolved to the original payload, and every payload is verified against its digest.
    Only the list of index shards, one per partition of the index sort, is collected to the driver.
    """
    spark = lookup_keys.sparkSession
    uri = absolute_path(spark, path)
    shards = sorted(
        map(tuple, spark.read.schema(_SHARDS_SCHEMA).parquet(f"{uri}/shards").collect())
    )
    has_page_id = "page_id" in lookup_keys.columns

    def build_prefixes(rows: Iterator[tuple]) -> Iterator[tuple[str]]:
        return (
            (capture_key(PageKey(*row)) if has_page_id else f"{url_key(*row)} ",)
            for row in rows
        )

    def locate_records(rows: Iterator[tuple[str]]) -> Iterator[tuple]:
        index = IndexReader(TaskFiles(uri), shards)
        return (location for (prefix,) in rows for location in index.locate(prefix))

    keys_df = lookup_keys.select(*(["page_id"] if has_page_id else []), "url")
    keys_df = (
        map_partition_rows(keys_df, build_prefixes, "prefix string")
        .distinct()
        .orderBy("prefix")
    )
    locations_df = materialize_as_parquet(
        map_partition_rows(
            keys_df, locate_records, "file string, offset long, length long"
        ),
        "places",
    )
    # Size partitions by the bytes to be read; Spark would size them by the small location rows.
    total_bytes = locations_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    partitioned_df = locations_df.repartition(
        num_partitions, "file", F.floor(F.col("offset") / _NEARBY_BYTES)
    )
    sorted_df = partitioned_df.sortWithinPartitions("file", "offset")
    return map_partition_rows(
        sorted_df, lambda rows: _read_records(rows, uri, shards), _CAPTURES_SCHEMA
    )


def _read_records(
    locations: Iterator[tuple], uri: str, shards: list[tuple]
) -> Iterator[tuple]:
    files = TaskFiles(uri)
    index = IndexReader(files, shards)

    @lru_cache(16)
    def read_original_payload(original: PageKey, digest: str) -> bytes:
        records = (
            decode_record(files.read(*location))
            for location in index.locate(capture_key(original))
        )
        return next(
            (r.payload for r in records if r.digest == digest and not r.original), b""
        )

    for location in locations:
        page, digest, payload, original = decode_record(files.read(*location))
        type_fields = ("response", None)
        if original:
            type_fields = ("revisit", original.page_id)
            payload = read_original_payload(original, digest)
        if payload_digest(payload) != digest:
            raise ValueError(
                f"The payload of {page.url} in {location[0]} does not match its digest"
            )
        yield *page, *type_fields, digest, payload
