"""Binary files in the shared folder, on any file system that pyarrow knows."""

from __future__ import annotations

import posixpath

from pyarrow import fs


def open_output(path: str):
    """A stream that writes a new file at ``path`` (a local path or a URI), making its folder."""
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(posixpath.dirname(name), recursive=True)
    return store.open_output_stream(name, compression=None)


def open_input(path: str):
    """A file at ``path`` that can be read from any position."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)
