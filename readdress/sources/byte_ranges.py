"""Read parts of a file in a task, through any file system that PyArrow reaches."""

import io
import re
from collections.abc import Iterator

from pyarrow.fs import FileSystem

# Files that cannot be entered in the middle. Their offsets count the unpacked bytes.
COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|lz4|zst)$"


class ByteRangeReader:
    """A file whose parts are read in ascending order."""

    def __init__(self, filesystem: FileSystem, path: str):
        self._is_compressed = bool(re.search(COMPRESSED_FILE_PATTERN, path))
        opener = (
            filesystem.open_input_stream
            if self._is_compressed
            else filesystem.open_input_file
        )
        self._file = io.BufferedReader(opener(path), 1 << 16)
        self._at = 0

    def read(self, start: int, end: int) -> bytes:
        """The bytes from ``start`` up to ``end``, or up to the end of the file."""
        if self._is_compressed:
            self._file.read(start - self._at)
        else:
            self._file.seek(start)
        return self._passed(start, self._file.read(end - start))

    def lines(self, start: int, size: int) -> Iterator[tuple[int, bytes]]:
        """The whole lines that begin within ``size`` bytes from ``start``, after their offset.

        Of a compressed file, such blocks follow one another until it ends.
        """
        end = start + size
        if start:
            self._file.seek(start - 1)
            start += len(self._file.readline(size + 1)) - 1
        while start < end and (data := self.read(start, end)):
            rest = b"" if data.endswith(b"\n") else self._file.readline()
            yield start, self._passed(start, data + rest)
            start = self._at
            end = self._at + size * self._is_compressed

    def _passed(self, start: int, data: bytes) -> bytes:
        self._at = start + len(data)
        return data
