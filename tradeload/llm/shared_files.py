"""Files in the shared folder, as Python workers read and write them."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store a folder lies in, and the folder's path there."""
    if path.startswith("file:/") and not path.startswith("file:///"):
        path = "file://" + path[len("file:") :]
    return fs.FileSystem.from_uri(path)


def write_array(folder: str, name: str, values: np.ndarray) -> str:
    """Write an array under a new name and return that; a task run again disturbs nothing."""
    store, root = file_system(folder)
    store.create_dir(root, recursive=True)
    name = f"{name}-{uuid.uuid4().hex}.{values.dtype.str[1:]}"
    with store.open_output_stream(f"{root}/{name}") as out:
        out.write(np.ascontiguousarray(values).data.cast("B") if len(values) else b"")
    return name


_copies: dict[str, str] = {}


def map_array(folder: str, name: str) -> np.ndarray:
    """A written array, memory-mapped; from a remote store each worker copies it once."""
    store, root = file_system(folder)
    path, kind = f"{root}/{name}", np.dtype("<" + name.rpartition(".")[2])
    if not isinstance(store, fs.LocalFileSystem):
        if path not in _copies:
            handle, local = tempfile.mkstemp()
            with os.fdopen(handle, "wb") as out, store.open_input_stream(path) as source:
                while chunk := source.read(1 << 24):
                    out.write(chunk)
            _copies[path] = local
        path = _copies[path]
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
