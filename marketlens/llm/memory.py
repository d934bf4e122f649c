"""Release unused Python worker memory between tasks.

Spark reuses Python workers, and the Arrow and NumPy allocators retain freed memory. Without an
explicit release, each idle worker would stay at its peak memory usage until the application ends.
"""

import functools
import inspect
from collections.abc import Callable

import pyarrow as pa


def releasing_memory(function: Callable) -> Callable:
    """Decorate a task function or generator to return freed memory to the OS when it completes."""

    def function_wrapper(*args):
        result = function(*args)
        _release_unused_memory()
        return result

    def generator_wrapper(*args):
        yield from function(*args)
        _release_unused_memory()

    wrapper = functools.wraps(function)(
        generator_wrapper if inspect.isgeneratorfunction(function) else function_wrapper
    )
    # Preserve the signature: Spark counts the parameters to decide whether to pass the group key.
    wrapper.__signature__ = inspect.signature(function)
    return wrapper


def _release_unused_memory() -> None:
    pa.default_memory_pool().release_unused()
    # The system pool is the C library's heap, which NumPy and Python also use.
    pa.system_memory_pool().release_unused()
