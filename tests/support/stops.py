"""Stopping a job between any two of its lasting steps, as a lost machine would."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from itertools import count
from unittest.mock import patch

from parcelyard.sources import batch_files, versions

DURABLE_STEPS = (
    (versions, "create_marker"),
    (batch_files, "copy_files"),
    (batch_files, "move_files"),
)


class Stopped(RuntimeError):
    """The staged failure."""


def run_with_injected_failure(job: Callable[[], object], last_step: int) -> bool:
    """Run a job, but fail right after its n-th publish or file transfer. True if it finished."""
    steps = count(1)

    def stopping(step: Callable) -> Callable:
        def run(*arguments, **options):
            step(*arguments, **options)
            if next(steps) == last_step:
                raise Stopped

        return run

    with ExitStack() as patches:
        for module, name in DURABLE_STEPS:
            patches.enter_context(
                patch.object(module, name, stopping(getattr(module, name)))
            )
        try:
            job()
        except Exception as error:
            # A stream reports the failure of a micro-batch as text inside its own exception.
            if not isinstance(error, Stopped) and Stopped.__name__ not in str(error):
                raise
            return False
    return True
