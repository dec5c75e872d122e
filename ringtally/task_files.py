"""Files that tasks read and write themselves, in storage that all executors share.

Paths are spelt as Hadoop prints them, with their scheme. PyArrow does the work, so on HDFS it needs libhdfs.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem

_PATH_RE = re.compile(
    r"(?:(?P<scheme>\w+):(?://(?P<authority>[^/]*))?)?(?P<path>/.*)", re.DOTALL
)
# Hadoop's schemes that PyArrow knows by another name.
_SCHEME_ALIASES = {None: "file", "s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """The file system of a path, and the path within it."""
    scheme, authority, rest = _PATH_RE.fullmatch(path).groups()
    store = f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority or ''}/"
    if store not in _filesystem_cache:
        _filesystem_cache[store] = FileSystem.from_uri(store)
    filesystem, root = _filesystem_cache[store]
    return filesystem, root.rstrip("/") + rest


def list_file_sizes(folder: str) -> dict[str, int]:
    """The size of every file under a folder, by its path from there."""
    filesystem, location = resolve_filesystem(folder)
    entries = filesystem.get_file_info(FileSelector(location, recursive=True))
    return {
        posixpath.relpath(entry.path, location): entry.size
        for entry in entries
        if entry.is_file
    }


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for `read_at(size, offset)`, which fetches only those bytes."""
    filesystem, location = resolve_filesystem(path)
    return filesystem.open_input_file(location)


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name, and give it its own once it is whole.

    A task that is lost, retried or run twice therefore never shows half a file, nor leaves two.
    """
    filesystem, location = resolve_filesystem(path)
    folder = posixpath.dirname(location)
    draft = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(draft, location)
