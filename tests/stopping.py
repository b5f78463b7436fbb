"""Inject a failure right after a job step to simulate an application crash."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import ModuleType

import pytest


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopping_after(module: ModuleType | type, step: str) -> Iterator[None]:
    original = getattr(module, step)

    def run_and_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise SimulatedFailure

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, step, run_and_fail)
        yield
