"""Fault injection: interrupt a load to verify that a rerun recovers from the failure."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import count

from starmart.plans.gold import LoadStep, StepListener


class _SimulatedFailure(Exception):
    pass


@contextmanager
def stop_after(step: LoadStep, spared_loads: int = 0) -> Iterator[StepListener]:
    """Yield a listener that aborts the block at ``step``, after letting ``spared_loads`` loads pass it."""
    load_counter = count()

    def listener(current_step: LoadStep) -> None:
        if current_step == step and next(load_counter) == spared_loads:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        yield listener
