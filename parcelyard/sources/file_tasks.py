"""What a task does to a single file.

Every function may be run twice, or by two attempts at once, with the same outcome. A file appears
under its name only when it is complete. Folders are URIs. The module travels to the executors with
the task, so it imports nothing from this package.
"""

from __future__ import annotations

import copy
import hashlib
import os
import shutil
import struct
import sys
import time
import uuid
import zlib
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import partial
from io import BufferedReader, BytesIO
from itertools import count
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote, urlparse

from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# On these file systems Arrow takes the bucket as the first part of a path.
_OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs")
_BUFFER_BYTES = 1 << 20
# Some stores keep times in whole seconds, so a file this young could change again unnoticed.
_SETTLING_SECONDS = 2
# The start of the checksum file that Hadoop keeps beside a local file, and its bytes per sum.
_CHECKSUM_MAGIC, _BYTES_PER_SUM = b"crc\0", 512


class FileInfo(NamedTuple):
    """What a listing says of a file. It was ``modified`` so many microseconds after 1970.

    The ``stamp`` changes with every write, on a local disk even if the time is set back afterwards.
    """

    name: str
    size: int
    modified: int
    stamp: int | None


class Folder:
    """A folder on any file system that Arrow can reach.

    Arrow does not see Hadoop's credentials or endpoints. Where the URI and the environment do not
    tell it enough, give it a ``filesystem`` that is already set up.
    """

    def __init__(self, uri: str, filesystem: FileSystem | None = None):
        if filesystem is None:
            self.files, self.path = FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )
        else:
            parts = urlparse(uri)
            bucket = parts.netloc if parts.scheme in _OBJECT_STORE_SCHEMES else ""
            self.files = filesystem
            self.path = bucket + unquote(parts.path)

    def path_of(self, name: str) -> str:
        """The path of a file in the folder."""
        return f"{self.path}/{name}"

    def child(self, name: str) -> Folder:
        """A folder inside this one."""
        inner = copy.copy(self)
        inner.path = self.path_of(name)
        return inner

    def has(self, name: str) -> bool:
        """Whether the folder holds a file of this name."""
        return self.files.get_file_info(self.path_of(name)).type != FileType.NotFound

    def visible_files(self, wanted: Callable[[str], bool] = bool) -> Iterator[FileInfo]:
        """The files with a wanted name, except those whose name marks them as hidden."""

        def is_listed(name: str) -> bool:
            return not name.startswith((".", "_")) and wanted(name)

        if isinstance(self.files, LocalFileSystem) and os.path.isdir(self.path):
            for entry in os.scandir(self.path):
                if is_listed(entry.name) and entry.is_file():
                    stat = entry.stat()
                    yield FileInfo(
                        entry.name,
                        stat.st_size,
                        stat.st_mtime_ns // 1000,
                        stat.st_ctime_ns,
                    )
            return
        settled = time.time_ns() - _SETTLING_SECONDS * 10**9
        for info in self.files.get_file_info(
            FileSelector(self.path, allow_not_found=True)
        ):
            if info.is_file and is_listed(info.base_name):
                stamp = info.mtime_ns if info.mtime_ns < settled else None
                yield FileInfo(info.base_name, info.size, info.mtime_ns // 1000, stamp)

    def open(self, name: str) -> BinaryIO:
        """A stream of a file's bytes."""
        return self.files.open_input_stream(self.path_of(name), compression=None)

    def lines(self, name: str, start: int, end: int) -> list[bytes]:
        """The lines that begin within a range of a file's bytes; none if the file is gone."""
        try:
            stream = BufferedReader(self.files.open_input_file(self.path_of(name)))
        except FileNotFoundError:
            return []
        with stream:
            if start:
                stream.seek(start - 1)
                stream.readline()
            text = stream.read(max(end - stream.tell(), 0))
            if text and not text.endswith(b"\n"):
                text += stream.readline()
        return (text if start else text.removeprefix(BOM_UTF8)).splitlines()

    def digest(self, name: str) -> bytes:
        """A hash of a file's bytes."""
        with self.open(name) as stream:
            return hashlib.file_digest(stream, "sha256").digest()

    def add(self, name: str, content: BinaryIO) -> None:
        """Write a file, unless one of this name is there."""
        if not self.has(name):
            with self.draft() as (stream, draft):
                shutil.copyfileobj(content, stream)
            self.rename(draft, name)

    def add_empty(self, name: str) -> None:
        """Like ``add`` for a file without content, which is complete at once and needs no draft."""
        if not self.has(name):
            try:
                self.files.open_output_stream(self.path_of(name), None).close()
            except FileNotFoundError:
                self.add(name, BytesIO())

    @contextmanager
    def draft(self) -> Iterator[tuple[BinaryIO, str]]:
        """A stream into a new hidden file, and its name, to be renamed once it is closed."""
        self.files.create_dir(self.path)
        name = f".{uuid.uuid4().hex}.part"
        try:
            with self.files.open_output_stream(
                self.path_of(name), None, _BUFFER_BYTES
            ) as stream:
                yield stream, name
        except BaseException:
            with suppress(OSError):
                self.files.delete_file(self.path_of(name))
            raise

    def rename(self, name: str, new_name: str) -> None:
        """Give a file another name, in place of any file that has it."""
        self.files.move(self.path_of(name), self.path_of(new_name))

    def take_in(self, path: str, name: str) -> None:
        """Move a finished file here from the same file system, in place of any of that name.

        If Hadoop keeps checksums of the old one they are renewed, or it would refuse the new one.
        It ignores an empty checksum file, so there is no moment at which it would.
        """
        parents, slash, own = name.rpartition("/")
        sums = f"{parents}{slash}.{own}.crc"
        if not (isinstance(self.files, LocalFileSystem) and self.has(sums)):
            self.files.move(path, self.path_of(name))
            return
        with open(self.path_of(sums), "wb") as stream, open(path, "rb") as content:
            self.files.move(path, self.path_of(name))
            crcs = list(
                map(zlib.crc32, iter(partial(content.read, _BYTES_PER_SUM), b""))
            )
            stream.write(
                struct.pack(f">4sI{len(crcs)}I", _CHECKSUM_MAGIC, _BYTES_PER_SUM, *crcs)
            )

    def copy_to(self, target: Folder, name: str, new_name: str) -> None:
        """Copy a file, unless the target has one of that name."""
        if not target.has(new_name):
            with self.open(name) as stream:
                target.add(new_name, stream)

    def move_to(self, target: Folder, name: str, new_name: str) -> None:
        """Move a file within one file system. A different file in its way gets a number."""
        with suppress(FileNotFoundError):
            if target.has(new_name) and target.digest(new_name) != self.digest(name):
                numbered = (f"{new_name}.{number}" for number in count(1))
                aside = next(each for each in numbered if not target.has(each))
                target.files.move(target.path_of(new_name), target.path_of(aside))
            target.files.create_dir(target.path)
            self.files.move(self.path_of(name), target.path_of(new_name))
