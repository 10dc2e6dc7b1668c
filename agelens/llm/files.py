"""Files that tasks read and write themselves, on every file system that Arrow knows."""

from __future__ import annotations

from pyarrow import fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def create(path: str):
    """A new file to write to. Missing folders are made."""
    system, inner = located(path)
    system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(inner, compression=None)  # by default Arrow packs what is named .gz again


def open_file(path: str):
    """A file to read from any place."""
    system, inner = located(path)
    return system.open_input_file(inner)
