"""Run plan checks concurrently. Small Spark jobs are dominated by overhead, so a thread pool saves minutes."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` on the ``name`` parameter of every selected test that uses the calling fixture.

    Return futures keyed by name. Each test calls ``result()`` on its own future, which re-raises any exception
    from its check.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check, name)
            for name in (test.callspec.params["name"] for test in tests)
        }
