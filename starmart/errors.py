"""Exceptions raised by warehouse loads."""

from __future__ import annotations

from collections.abc import Mapping


class ConstraintViolation(Exception):
    """Raised when a load fails validation, before any table is modified.

    ``violations`` maps each violated constraint to the number of offending rows or keys.
    """

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        details = "; ".join(
            f"{name}: {count}" for name, count in self.violations.items()
        )
        super().__init__(f"load refused, broken constraints: {details}")


def raise_on_violations(counts: Mapping[str, int]) -> None:
    """Raise ``ConstraintViolation`` if any constraint has a nonzero violation count."""
    violations = {name: count for name, count in counts.items() if count}
    if violations:
        raise ConstraintViolation(violations)
