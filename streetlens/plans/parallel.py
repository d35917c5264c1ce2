"""Running independent Spark jobs of one plan at the same time.

Spark schedules jobs submitted from several threads of one session side by
side, so two writes that do not depend on each other (traffic and weather)
share the executors instead of waiting for each other.  Any failure is raised
after all have finished, so a run never reports success over a failed write.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def run_together(*steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently and return their results in order; re-raise the first failure."""
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]
