"""Validation of user-supplied parameters, run before any Spark job starts."""

import math
from dataclasses import dataclass
from datetime import timedelta
from numbers import Integral, Real

DEFAULT_SEED = 42


def check_count(name: str, value: int, minimum: int = 0) -> None:
    if isinstance(value, bool) or not isinstance(value, Integral) or value < minimum:
        raise ValueError(
            f"{name} must be an integer of at least {minimum}, got {value!r}"
        )


def check_distance(value: float) -> None:
    if not isinstance(value, Real) or not 0 < value < math.inf:
        raise ValueError(f"distance must be finite and above 0, got {value!r}")


def check_share(name: str, value: float) -> None:
    if not isinstance(value, Real) or not 0 < value <= 1:
        raise ValueError(f"{name} must be above 0 and at most 1, got {value!r}")


def check_chance(name: str, value: float) -> None:
    if not isinstance(value, Real) or not 0 < value < 1:
        raise ValueError(f"{name} must be above 0 and below 1, got {value!r}")


def check_tolerance(phi: float, epsilon: float) -> None:
    check_share("phi", phi)
    if not isinstance(epsilon, Real) or not 0 < epsilon < phi:
        raise ValueError(
            f"epsilon must be above 0 and below phi = {phi}, got {epsilon!r}"
        )


def check_seed(value: int) -> None:
    if isinstance(value, bool) or not isinstance(value, Integral):
        raise ValueError(f"seed must be an integer, got {value!r}")


def reservoir_size(phi: float) -> int:
    """Return the sample size at which an item with relative frequency ``phi`` is expected to appear once."""
    check_share("phi", phi)
    return math.ceil(1 / phi)


@dataclass(frozen=True)
class Support:
    """Support threshold for frequent items and error bounds for sticky sampling.

    An item is frequent if its relative frequency is at least ``phi``. Sticky sampling reports
    no item below ``phi - epsilon``, and misses a frequent item with probability at most ``delta``.
    """

    phi: float
    epsilon: float
    delta: float

    def __post_init__(self) -> None:
        check_tolerance(self.phi, self.epsilon)
        check_chance("delta", self.delta)

    def frequent_from(self, n: int) -> float:
        """Return the minimum count for an item to be frequent among ``n`` elements."""
        return n * self.phi

    def reported_from(self, n: int) -> float:
        """Return the minimum estimated count for sticky sampling to report an item."""
        return (self.phi - self.epsilon) * n

    def sticky_rate(self, n: int) -> float:
        """Return the per-occurrence probability of admission to the sticky table, given ``n`` elements."""
        expected_samples = math.log(1 / (self.delta * self.phi)) / self.epsilon
        return min(1.0, expected_samples / n) if n else 1.0


@dataclass(frozen=True)
class Windows:
    """Sliding windows of a fixed ``length`` that start every ``slide``, aligned to midnight on 1970-01-01.

    A row is on time if it is received at most ``lateness`` after its event time.
    """

    length: timedelta
    slide: timedelta
    lateness: timedelta

    def __post_init__(self) -> None:
        if any(
            duration.microseconds
            for duration in (self.length, self.slide, self.lateness)
        ):
            raise ValueError(f"windows are measured in whole seconds, got {self}")
        if not timedelta(0) < self.slide <= self.length or self.lateness < timedelta(0):
            raise ValueError(
                f"windows need 0 < slide <= length and lateness >= 0, got {self}"
            )
