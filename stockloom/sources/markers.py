"""File system helpers for library-managed folders: ownership, progress markers and safe commits.

Persistent data is never deleted. A replaced folder or file is archived alongside it under
``_stockloom/replaced-versions``.
"""

import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_OWN_FILES = "_stockloom"


class MarkerFile:
    """An empty marker file on any file system that Spark can write to.

    Spark's readers skip names that start with an underscore, so markers can share a data folder.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files, self._path = locate(spark, path)

    def is_set(self) -> bool:
        return self._files.exists(self._path)

    def set(self) -> None:
        self._files.create(self._path).close()


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as source:
        return bytes(source.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as out:
        out.write(text.encode())


def get_folder_size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = locate(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def child_path(folder: str, name: str) -> str:
    """Build a table or export path. Names must be identifiers, so it cannot escape ``folder``."""
    if not name.removesuffix(".csv").isidentifier():
        raise ValueError(f"Not a valid table or export name: {name!r}")
    return f"{folder.rstrip('/')}/{name}"


def internal_path(folder: str, name: str) -> str:
    """Build a path in the library's internal subfolder, which readers of ``folder`` skip."""
    return f"{child_path(folder, _OWN_FILES)}/{name}"


def claim_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Claim and return the ``child_path``, which must be new or created by this library.

    Every replacement runs this check, so a misconfigured output folder never moves unrelated files.
    """
    path = child_path(folder, name)
    ownership_marker = MarkerFile(spark, internal_path(folder, name))
    if not ownership_marker.is_set():
        if path_exists(spark, path) and not path_exists(
            spark, child_path(path, _OWN_FILES)
        ):
            raise FileExistsError(
                f"{path} was not written by stockloom and will not be replaced"
            )
        ownership_marker.set()
    return path


def new_staging_path(folder: str, name: str) -> str:
    """Return a unique staging path for the next version of ``name``."""
    return internal_path(folder, f"draft-versions/{name}-{uuid.uuid4().hex}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    (fs, source_path), (_, target_path) = locate(spark, source), locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def archive_version(spark: SparkSession, folder: str, relative_path: str) -> str | None:
    """Archive a file or folder and return its new path, or None if it does not exist."""
    path = f"{folder.rstrip('/')}/{relative_path}"
    if not path_exists(spark, path):
        return None
    archive_path = internal_path(
        folder, f"replaced-versions/{relative_path}-{time.time_ns()}"
    )
    move(spark, path, archive_path)
    return archive_path


def commit_staged(
    spark: SparkSession, draft: str, folder: str, relative_path: str
) -> None:
    """Move staged output to its final path, rolling back to the previous version on failure."""
    path = f"{folder.rstrip('/')}/{relative_path}"
    archive_path = archive_version(spark, folder, relative_path)
    try:
        move(spark, draft, path)
    finally:
        if archive_path and not path_exists(spark, path):
            move(spark, archive_path, path)


@contextmanager
def replacing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``name`` only if the block succeeds.

    The staged output first moves to a fixed pending-commit path. If the job is killed after that,
    readers find it through ``resolve_read_path`` and the next writer completes the commit.
    """
    claim_output_path(spark, folder, name)
    recover_pending_commit(spark, folder, name)
    staging_path = new_staging_path(folder, name)
    yield staging_path
    move(spark, staging_path, _pending_commit_path(folder, name))
    recover_pending_commit(spark, folder, name)


def recover_pending_commit(spark: SparkSession, folder: str, name: str) -> None:
    """Complete the pending commit for ``name``, if there is one."""
    if path_exists(spark, _pending_commit_path(folder, name)):
        commit_staged(spark, _pending_commit_path(folder, name), folder, name)


def recover_pending_commits(spark: SparkSession, folder: str) -> list[str]:
    """Complete all pending commits in a folder and return the committed names."""
    names = sorted(list_child_names(spark, internal_path(folder, "ready-versions")))
    for name in names:
        recover_pending_commit(spark, folder, name)
    return names


def resolve_read_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the ``child_path``, falling back to a killed job's pending commit if it is missing."""
    path = child_path(folder, name)
    pending_path = _pending_commit_path(folder, name)
    return (
        pending_path
        if not path_exists(spark, path) and path_exists(spark, pending_path)
        else path
    )


def _pending_commit_path(folder: str, name: str) -> str:
    return internal_path(folder, f"ready-versions/{name}")


@contextmanager
def working_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a uniquely named temporary folder and delete it when the block exits."""
    path = new_staging_path(folder, "work")
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not make {path}")
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
