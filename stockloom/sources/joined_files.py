"""Concatenate part files written by parallel tasks into a single file, preserving their order."""

import os
import re
import shutil
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import SparkSession

from stockloom.sources import markers

_PART = re.compile(r"part-([0-9]+)-.*[-.]c([0-9]+)\.\w+")
_CAN_CONCATENATE = "fs.capability.paths.concat"
_BUFFER_BYTES = 1 << 22


def concat_parts(
    spark: SparkSession, parts_folder: str, heading: str, target: str
) -> None:
    """Concatenate a header and the part files into a new file, possibly consuming the parts.

    On a mounted file system, one task per part copies it to its offset in ``target``. File systems
    with native concat support, such as HDFS, link the blocks without copying. All others support
    only sequential writes, so the parts are streamed through a single writer.
    """
    files, folder = markers.locate(spark, parts_folder)
    header_path, target_path = (
        markers.locate(spark, p)[1] for p in (f"{parts_folder}/heading", target)
    )
    markers.write_text(spark, header_path.toString(), heading)
    parts = [files.getFileStatus(header_path), *_list_part_files(files, folder)]
    files.mkdirs(target_path.getParent())
    if files.getUri().getScheme() == "file":
        _copy_side_by_side(spark, parts, files.makeQualified(target_path))
    elif files.hasPathCapability(folder, _CAN_CONCATENATE):
        _concat_blocks(spark, files, parts, target_path)
    else:
        _concat_by_copy(spark, files, parts, target_path)
    if files.getFileStatus(target_path).getLen() != sum(
        part.getLen() for part in parts
    ):
        raise OSError(f"{target} is not as long as its parts")


def concat_parts_with_headers(
    spark: SparkSession, parts_folder: str, heading: str, target: str
) -> bool:
    """Concatenate parts that each start with ``heading`` into a new file with a single header.

    The parts are left in place. Returns whether concatenation was possible, which requires
    uncompressed parts on a mounted file system.
    """
    (files, folder), (target_files, target_path) = (
        markers.locate(spark, path) for path in (parts_folder, target)
    )
    is_mounted = (
        files.getUri().getScheme() == target_files.getUri().getScheme() == "file"
    )
    parts = (
        _list_part_files(files, folder) if is_mounted and files.exists(folder) else []
    )
    header_bytes = heading.encode()
    if not parts or not all(_starts_with(part, header_bytes) for part in parts):
        return False
    files.mkdirs(target_path.getParent())
    _copy_side_by_side(
        spark, parts, files.makeQualified(target_path), len(header_bytes)
    )
    return True


def _list_part_files(files, folder) -> list:
    parts_by_index = {
        tuple(map(int, match.groups())): status
        for status in files.listStatus(folder)
        if (match := _PART.fullmatch(status.getPath().getName())) and status.getLen()
    }
    return [parts_by_index[index] for index in sorted(parts_by_index)]


def _starts_with(part, prefix: bytes) -> bool:
    with open(part.getPath().toUri().getPath(), "rb") as source:
        return source.read(len(prefix)) == prefix


def _copy_side_by_side(
    spark: SparkSession, parts: Sequence, joined, skip: int = 0
) -> None:
    """Copy the parts in parallel, skipping ``skip`` leading bytes of every part but the first.

    Tasks are idempotent: a retry writes the same bytes at the same offset.
    """
    source_paths = [part.getPath().toUri().getPath() for part in parts]
    read_offsets = [0, *[skip] * (len(parts) - 1)]
    write_offsets = [
        0,
        *accumulate(part.getLen() - start for part, start in zip(parts, read_offsets)),
    ]
    target = joined.toUri().getPath()
    # Set the final size up front, or a network file system may pad one write over another.
    with open(target, "xb") as target_file:
        target_file.truncate(write_offsets[-1])

    def copy_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                with open(source_paths[index], "rb") as source, open(
                    target, "r+b"
                ) as out:
                    source.seek(read_offsets[index])
                    out.seek(write_offsets[index])
                    shutil.copyfileobj(source, out, _BUFFER_BYTES)
                    out.flush()
                    os.fsync(out.fileno())
                    if out.tell() != write_offsets[index + 1]:
                        raise OSError(f"{source_paths[index]} has changed in length")
            yield batch

    tasks_df = spark.range(0, len(parts), numPartitions=len(parts))
    tasks_df.mapInArrow(copy_parts, tasks_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _concat_blocks(spark: SparkSession, files, parts: Sequence, joined) -> None:
    """Link the parts' blocks into an empty file, which must be in their folder, then rename it."""
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    source_paths = spark.sparkContext._gateway.new_array(path_class, len(parts))
    source_paths[:] = [part.getPath() for part in parts]
    staging_path = source_paths[0].suffix("-and-parts")
    files.create(staging_path, False).close()
    files.concat(staging_path, source_paths)
    if not files.rename(staging_path, joined):
        raise OSError(f"Could not rename {staging_path} to {joined}")


def _concat_by_copy(spark: SparkSession, files, parts: Sequence, joined) -> None:
    io_utils = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils")
    out = files.create(joined, False)
    try:
        for part in parts:
            source = files.open(part.getPath())
            try:
                io_utils.copyBytes(source, out, _BUFFER_BYTES)
            finally:
                source.close()
    finally:
        out.close()
