"""PyArrow file access for Python tasks, using Spark and Hadoop paths."""

import re
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSystem

from tarnworks.functions.numbers import MIB

# Map Hadoop URI schemes to their PyArrow equivalents.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. Paths without a scheme use the local file system."""
    fs, fs_path = _resolve_path(path)
    return fs.open_input_file(fs_path)


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating parent folders as needed."""
    fs, fs_path = _resolve_path(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    return fs.open_output_stream(fs_path, compression=None, buffer_size=MIB)


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and a path within it.

    Hadoop paths are not URL-encoded, so everything after the authority is taken literally.
    """
    scheme, authority, raw_path = re.fullmatch(
        r"(?s)(?:(\w+):(?://([^/]*))?)?(.*)", path
    ).groups("")
    fs, root = _get_file_system(SCHEME_ALIASES.get(scheme, scheme or "file"), authority)
    return fs, root.rstrip("/") + raw_path


@cache
def _get_file_system(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{scheme}://{authority}/")
