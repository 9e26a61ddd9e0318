"""Key-value tables too large for one machine's memory, as sorted arrays in shared storage.

A table's 64-bit keys are cut into shards by their highest bits; each shard is
one file of sorted keys and one for each column of values. Tasks map the files
into memory, so workers of one machine share the pages that they touch. Files
of a store that can't be mapped are first copied to the worker's own disk and
unlinked as soon as they are open.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

PARTIAL_SCHEMA = "shard int, keys binary, values binary"


class Shard(NamedTuple):
    """``names``: the files of the keys and of each column; ``first``: keys in earlier shards."""

    names: tuple[str, ...]
    first: int
    size: int


class Table(NamedTuple):
    """``types``: what looked-up values of each column are returned as; a shard may hold them in fewer bytes."""

    folder: str
    types: tuple[str, ...]
    shards: tuple[Shard, ...]

    @property
    def size(self) -> int:
        return sum(s.size for s in self.shards)


def write(folder: str, array: np.ndarray) -> str:
    """Write an array under a new name, which ends in its type, so that a repeated task can't spoil a file in use."""
    name = f"{uuid.uuid4().hex}.{array.dtype.str[1:]}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(np.ascontiguousarray(array))
    return name


_mapped: dict[str, np.ndarray] = {}


def narrowed(counts: np.ndarray) -> np.ndarray:
    """The same whole numbers in the fewest bytes that hold the largest."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def read(folder: str, name: str) -> np.ndarray:
    """The array in a file, mapped into memory once in each worker."""
    if name not in _mapped:
        store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
        if isinstance(store, fs.LocalFileSystem):
            _mapped[name] = _map(path, name)
        else:
            with tempfile.NamedTemporaryFile() as copy:
                with store.open_input_stream(path) as source:
                    shutil.copyfileobj(source, copy)
                copy.flush()
                _mapped[name] = _map(copy.name, name)
    return _mapped[name]


def _map(path: str, name: str) -> np.ndarray:
    kind = name.rpartition(".")[2]
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)


def shard_of(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(n_shards)) >> np.uint64(32)


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as the bytes of their differences, all highest bytes together and so on, which compress well."""
    return np.diff(keys, prepend=keys.dtype.type(0)).view(np.uint8).reshape(-1, keys.itemsize).T.tobytes()


def unpacked(data: pa.Buffer, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind)


def partials(keys: np.ndarray, values: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Sorted keys and their values as one row for each shard, to be merged by shard."""
    bounds = np.searchsorted(shard_of(keys, n_shards), np.arange(n_shards + 1))
    some = np.flatnonzero(np.diff(bounds))
    cut = [slice(bounds[i], bounds[i + 1]) for i in some]
    return pa.RecordBatch.from_arrays(
        [pa.array(some, pa.int32()), pa.array([packed(keys[c]) for c in cut], pa.binary()), pa.array([values[c].tobytes() for c in cut], pa.binary())],
        ["shard", "keys", "values"],
    )


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys with the sums of their values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(values, first)


def merged(rows: pa.Table, key_kind: str, value_kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All partial rows of a shard as one: distinct sorted keys with summed values."""
    keys = np.concatenate([unpacked(x.as_buffer(), key_kind) for x in rows["keys"]])
    values = np.concatenate([np.frombuffer(x.as_buffer(), value_kind) for x in rows["values"]])
    return summed(keys, values)


def numbered(sizes: Sequence[tuple[int, int, tuple[str, ...]]]) -> tuple[Shard, ...]:
    """Shards in the order of their numbers, from (number, size, names)."""
    out, first = [], 0
    for _, size, names in sorted(sizes):
        out.append(Shard(names, first, size))
        first += size
    return tuple(out)


def keys_at(table: Table, places: np.ndarray) -> np.ndarray:
    """The keys at sorted ``places`` of the whole table."""
    bounds = np.append(np.searchsorted(places, [s.first for s in table.shards]), len(places))
    parts = [read(table.folder, s.names[0])[places[a:b] - s.first] for s, a, b in zip(table.shards, bounds, bounds[1:]) if a < b]
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def find(table: Table, keys: np.ndarray, columns: Sequence[int] = ()) -> Iterator[np.ndarray]:
    """For sorted distinct ``keys``: their places in the whole table, or -1, then the chosen columns' values, or 0."""
    place = np.full(len(keys), -1)
    values = [np.zeros(len(keys), table.types[c]) for c in columns]
    highest = [read(table.folder, s.names[0])[-1] for s in table.shards]
    bounds = np.concatenate(([0], np.searchsorted(keys, np.array(highest, np.uint64), "right")))
    for shard, a, b in zip(table.shards, bounds, bounds[1:]):
        if a == b:
            continue
        own = read(table.folder, shard.names[0])
        at = np.searchsorted(own, keys[a:b])
        known = np.flatnonzero(own[at] == keys[a:b])
        place[a + known] = shard.first + at[known]
        for c, value in zip(columns, values):
            value[a + known] = read(table.folder, shard.names[c + 1])[at[known]]
    yield place
    yield from values
