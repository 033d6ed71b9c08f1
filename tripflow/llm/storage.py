"""Byte streams to and from the file systems that tasks share."""

from __future__ import annotations

from pyarrow import NativeFile, fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Hadoop writes it (``file:/x``, ``s3a://b/x``)."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_output(uri: str) -> NativeFile:
    files, path = _located(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    return files.open_output_stream(path, compression=None)


def open_input(uri: str) -> NativeFile:
    files, path = _located(uri)
    return files.open_input_file(path)
