"""Assertions that random samples stay within six standard errors of their expected values."""

import math
from collections import Counter
from collections.abc import Collection, Sequence
from statistics import fmean


def assert_share(outcomes: Sequence[bool], probability: float) -> None:
    """Assert that the proportion of true `outcomes` is consistent with `probability`."""
    _assert_count(sum(outcomes), len(outcomes), probability)


def assert_uniform_choices(samples: Sequence, choices: Collection) -> None:
    """Assert that `samples` contains only `choices`, with roughly equal frequencies."""
    counts = Counter(samples)
    assert counts.keys() <= set(choices)
    for choice in choices:
        _assert_count(counts[choice], len(samples), 1 / len(choices))


def assert_uniform(samples: Sequence, low: float, high: float) -> None:
    """Assert that the range, mean and lowest-quarter proportion fit a uniform distribution."""
    assert low <= min(samples) and max(samples) <= high
    std_error = (high - low) / math.sqrt(12 * len(samples))
    assert abs(fmean(samples) - (low + high) / 2) <= 6 * std_error
    assert_share([sample < low + (high - low) / 4 for sample in samples], 0.25)


def _assert_count(count: int, trials: int, probability: float) -> None:
    std_error = math.sqrt(trials * probability * (1 - probability))
    assert (
        abs(count - trials * probability) <= 6 * std_error
    ), f"{count} in {trials} trials"
