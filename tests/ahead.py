"""Helpers for running a module's parametrized checks concurrently.

Jobs on small feeds spend most of their time in single-threaded query planning, so this is several times faster.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

THREADS = 6


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check`` to a thread pool with the parameters of each selected test that uses the requesting fixture."""
    tests = (test for test in request.session.items if test.module is request.module)
    cases = [
        test.callspec.params
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(THREADS)
    try:
        yield {tuple(case.values()): pool.submit(check, **case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
