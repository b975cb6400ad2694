"""Memory management for Python workers. Spark reuses workers, so memory retained by one task affects later ones."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from inspect import isgeneratorfunction

import pyarrow as pa


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system."""
    for backend in (pa.supported_memory_backends()[0], "system"):
        getattr(pa, f"{backend}_memory_pool")().release_unused()


@contextmanager
def _shared_allocator() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy, releasing unused memory on entry and exit.

    Arrow's default allocator has a separate heap, which stays at its peak size for the lifetime of the worker.
    """
    release_memory()
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        release_memory()


def with_memory_cleanup[**P, T](task: Callable[P, T]) -> Callable[P, T]:
    """Wrap a function or generator to run with the shared allocator and release unused memory afterwards."""

    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        with _shared_allocator():
            return task(*args, **kwargs)

    def generator_wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        with _shared_allocator():
            yield from task(*args, **kwargs)

    return wraps(task)(generator_wrapper if isgeneratorfunction(task) else wrapper)
