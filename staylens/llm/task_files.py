"""Binary files that tasks read and write themselves, on any store that Arrow can reach."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs


def open_file(path: str) -> pa.NativeFile:
    """Open for reading at any offset. A local file is mapped, so only touched pages are read."""
    system, location = _resolve_filesystem(path)
    return system.open_input_file(location)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write under a hidden name and then move into place, so a lost task leaves no torn file."""
    system, location = _resolve_filesystem(path)
    folder = posixpath.dirname(location)
    system.create_dir(folder)
    hidden = f"{folder}/_writing-{uuid.uuid4().hex}"
    with system.open_output_stream(hidden, compression=None) as stream:
        yield stream
    system.move(hidden, location)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        local = path.removeprefix("file://").removeprefix("file:")
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(local)
    # Hadoop and Arrow call the same object store by different schemes.
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
