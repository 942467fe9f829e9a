"""Precompute results for the selected cases of a parametrized test."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

THREADS = 6


def prefetch_results(
    request: pytest.FixtureRequest, run_case: Callable, *param_names: str
) -> Iterator[Callable]:
    """Fixture helper: submit ``run_case`` with each test's ``param_names`` values and yield a result lookup function.

    Cases run concurrently because a single job on a tiny input leaves most cores idle.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = dict.fromkeys(
        tuple(test.callspec.params[name] for name in param_names) for test in tests
    )
    pool = ThreadPoolExecutor(THREADS)
    futures = {case: pool.submit(run_case, *case) for case in cases}
    yield lambda *case: futures[case].result()
    pool.shutdown(cancel_futures=True)
