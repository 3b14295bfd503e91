"""What Python workers remember between tasks.

Spark gives a worker the tasks of one stage after the other. Models and word tables are worth
keeping for the next task of the same kind, but not beside those of other work: they would
add up to more than the work itself takes.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa

_remembered: list[Callable] = []
_current: list[str] = [""]


def remembered(make: Callable) -> Callable:
    """Let a worker keep what ``make`` returns until it begins other work."""
    kept = lru_cache(maxsize=2)(make)
    _remembered.append(kept)
    return kept


def free_memory() -> None:
    """Give memory that is no longer used back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def begin_work(work: Callable) -> None:
    """Forget what was remembered for any function but ``work``, the one that this task runs."""
    name = f"{work.__module__}.{work.__qualname__}"
    if name != _current[0]:
        for kept in _remembered:
            kept.cache_clear()
        gc.collect()
        free_memory()
        _current[0] = name
