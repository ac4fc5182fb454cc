"""Files in the shared folder that tasks write and read themselves.

Paths are URIs of any store that Arrow reaches. A file's name is new for every attempt of a task; only
names that a finished task returned are used, so a lost and repeated task does no harm.
"""

from __future__ import annotations

import io
import json
import re
import uuid

import numpy as np
from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind ``uri``; a path without scheme is on a mounted disk."""
    if uri.startswith("file:"):
        uri = re.sub("^file:/*", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def new_file(folder: str, ending: str) -> str:
    """URI of a file that doesn't exist yet, in a folder that does."""
    store, path = located(folder)
    store.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{ending}"


def write_array(folder: str, values: np.ndarray) -> str:
    uri = new_file(folder, ".npy")
    store, path = located(uri)
    with store.open_output_stream(path, compression=None) as out:
        np.lib.format.write_array(out, np.ascontiguousarray(values), allow_pickle=False)
    return uri


def read_array(uri: str) -> np.ndarray:
    """Memory-mapped where the shared folder is mounted, else read whole."""
    store, path = located(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r", allow_pickle=False) if store.get_file_info(path).size else np.zeros(0)
    with store.open_input_stream(path, compression=None) as source:
        return np.load(io.BytesIO(source.read()), allow_pickle=False)


def write_arrays(folder: str, arrays: list[np.ndarray]) -> str:
    """Several arrays in one file: their types and lengths as JSON, then the values, each at a multiple of 8 bytes."""
    layout = json.dumps([[a.dtype.str, len(a)] for a in arrays]).encode()
    pieces = [np.array([len(layout)]), np.frombuffer(layout, dtype=np.uint8), *map(np.ascontiguousarray, arrays)]
    return write_array(folder, np.concatenate([np.pad(p.view(np.uint8), (0, -p.nbytes % 8)) for p in pieces]))


def read_arrays(uri: str) -> list[np.ndarray]:
    data = read_array(uri)
    size = int(data[:8].view(np.int64)[0])
    at, out = 8 + size + -size % 8, []
    for kind, length in json.loads(data[8 : 8 + size].tobytes()):
        end = at + length * np.dtype(kind).itemsize
        out.append(data[at:end].view(kind))
        at = end + (at - end) % 8
    return out
