"""What a Python worker keeps from one task to the next."""

from __future__ import annotations

import gc
from collections.abc import Callable

import pyarrow as pa

_held: dict = {}


def release() -> None:
    """Free what earlier operators left in this worker."""
    if _held:
        _held.clear()
        gc.collect()
    pa.default_memory_pool().release_unused()


def kept[T](make: Callable[..., T], *key) -> T:
    """``make(*key)``, kept for the worker's next tasks until one asks for something else.

    Spark reuses Python workers for all stages of a job.  Each may hold one
    operator's tables at a time, not those of all operators that ran before.
    """
    if (make, key) not in _held:
        release()
        _held[make, key] = make(*key)
    return _held[make, key]
