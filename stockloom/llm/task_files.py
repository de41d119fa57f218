"""The files of a shared folder as a task sees them."""

import re
from functools import lru_cache
from urllib.parse import quote

from pyarrow import NativeFile, fs

_MAX_OPEN_FILES = 64


class TaskFiles:
    """A folder on any file system that Arrow can reach, given by its absolute Hadoop path."""

    def __init__(self, uri: str) -> None:
        uri = re.sub("^s3[an]:", "s3:", uri)  # Hadoop's names for what Arrow calls s3
        self._files, self._folder = fs.FileSystem.from_uri(quote(uri, safe="/:@"))
        self._open = lru_cache(_MAX_OPEN_FILES)(self._files.open_input_file)

    def create(self, name: str) -> NativeFile:
        path = f"{self._folder}/{name}"
        self._files.create_dir(path.rpartition("/")[0])
        return self._files.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> NativeFile:
        return self._open(f"{self._folder}/{name}")

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        file = self.open(name)
        return file.read_at(file.size() if length is None else length, offset)
