"""Memory of Python workers, which Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
import gc
import threading
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager

import pyarrow as pa

#: Seconds for which a value waits for the next task.
WAIT = 3.0

_kept: dict[Hashable, tuple[object, object]] = {}


def give_back_memory() -> None:
    """Return what this process has freed to the system, for the executor's other processes.

    The C allocator keeps freed memory unless it is told to trim it; only
    glibc's can be told.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


@contextmanager
def kept_between_tasks(name: Hashable, make: Callable[[], object]) -> Iterator[object]:
    """Something that is costly to make, kept for the next task of a stage.

    When no task of this process has asked for it for a few seconds, the stage
    is over and its memory goes back to the system.
    """
    _, value = _kept.pop(name, (None, None))
    value = make() if value is None else value
    yield value
    turn = object()
    _kept[name] = turn, value
    give_back_memory()
    timer = threading.Timer(WAIT, _drop, (name, turn))
    timer.daemon = True
    timer.start()


def _drop(name: Hashable, turn: object) -> None:
    if _kept.get(name, (None,))[0] is turn:
        del _kept[name]
        give_back_memory()
