"""Helpers for code that runs inside Python workers."""

from __future__ import annotations

import ctypes
import functools
import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa


def worker_cache(key: object, build: Callable[[], object]) -> object:
    """An object that lives as long as the Python worker, built on first use.

    Spark reuses a worker for many tasks but loads the task function anew each
    time, so tables worth keeping (a tokenizer, the words already encoded) are
    hung on a module of the worker process. Losing a worker loses only time.
    """
    home = vars(sys.modules.setdefault("tessera_worker_cache",
                                       types.ModuleType("tessera_worker_cache")))
    held = home.setdefault("held", {})
    if key not in held:
        held[key] = build()
    return held[key]


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """Give freed memory back to the system when a task's function has ended.

    Idle Python workers stay alive beside their executor and share its memory;
    without this each keeps the most that any of its tasks has needed.
    """
    @functools.wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        if hasattr(library := ctypes.CDLL(None), "malloc_trim"):      # only the GNU library has it
            library.malloc_trim(0)

    return run


def slices(batches: Iterator[pa.RecordBatch], text: str,
           max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of text at most.

    A single longer text stays whole in a slice of its own.
    """
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(text)).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + (size or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if start < len(sizes):
            yield batch.slice(start)
