"""Tables keyed by 64-bit hashes, kept as sorted arrays in the shared folder and memory-mapped by Python workers.

A table is dealt into slots by the top bits of its keys. Each slot is one file per column, written by the task that
owns the slot. Writing is repeatable: a task that runs again replaces its files with equal ones.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache

import numpy as np
import pyarrow.fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.workspace import run_folder

#: Keys of a slot, about, where the caller knows how many there are.
SLOT_KEYS = 1 << 19


def new_store(spark: SparkSession) -> str:
    """The address of a new, empty store."""
    path = run_folder(spark, "hashes")
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def slot_bits(keys: int) -> int:
    """Bits of the slot number for a table of about ``keys`` keys."""
    return max(4, int(keys // SLOT_KEYS).bit_length())


def slot_of(key: Column, bits: int) -> Column:
    """Slot of a key column."""
    return F.shiftrightunsigned(key, 64 - bits).cast("int")


def _place(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(path)


def write_slot(path: str, slot: int, columns: dict[str, np.ndarray]) -> None:
    """Write the columns of one slot; ``keys`` must be sorted as unsigned numbers."""
    files, folder = _place(path)
    files.create_dir(folder, recursive=True)
    for name, values in columns.items():
        draft = f"{folder}/.{slot}.{name}.{uuid.uuid4().hex}"
        with files.open_output_stream(draft) as out:
            out.write(np.ascontiguousarray(values).data if len(values) else b"")
        files.move(draft, f"{folder}/{slot}.{name}")


@lru_cache(maxsize=4096)
def _mapped(path: str, name: str, dtype: np.dtype) -> np.ndarray:
    """A column file as a read-only map; empty if the slot has none. A file in a remote store is fetched to an unnamed
    temporary file first, which ends with the worker."""
    files, folder = _place(path)
    where = f"{folder}/{name}"
    if files.get_file_info(where).size in (None, 0):
        return np.zeros(0, dtype)
    if isinstance(files, pyarrow.fs.LocalFileSystem):
        return np.memmap(where, dtype, "r")
    local = tempfile.TemporaryFile()
    with files.open_input_stream(where) as source:
        while block := source.read(1 << 24):
            local.write(block)
    local.flush()
    return np.memmap(local, dtype, "r")


class HashStore:
    """Looks up many keys at once in the store at ``path``. Columns and their types are given by name."""

    def __init__(self, path: str, bits: int, columns: dict[str, type]):
        self.path, self.bits, self.columns = path, bits, columns

    def column(self, slot: int, name: str, dtype: type) -> np.ndarray:
        return _mapped(self.path, f"{slot}.{name}", np.dtype(dtype))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Whether each key is there, and its columns (0 where it isn't). ``keys`` must be sorted."""
        found = np.zeros(len(keys), bool)
        values = {name: np.zeros(len(keys), dtype) for name, dtype in self.columns.items()}
        slots = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        edges = np.flatnonzero(np.diff(slots, prepend=-1))
        for begin, end in zip(edges, np.append(edges[1:], len(keys))):
            slot = int(slots[begin])
            known = self.column(slot, "keys", np.uint64)
            if not len(known):
                continue
            at = np.minimum(np.searchsorted(known, keys[begin:end]), len(known) - 1)
            hit = known[at] == keys[begin:end]
            found[begin:end] = hit
            for name, dtype in self.columns.items():
                values[name][begin:end] = np.where(hit, self.column(slot, name, dtype)[at], 0)
        return found, values
