"""A cumulative-sum test that finds where a series of values begins to run higher."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import inf
from statistics import fmean, stdev
from typing import NamedTuple

#: Values that set the usual level, deviation that is tolerated, and sum that means a change, both in standard deviations.
LEARNED, TOLERATED, LIMIT = 10, 0.5, 5.0


class Change(NamedTuple):
    """The value at ``at`` showed that the series has run above ``level_before`` since ``since``."""

    at: tuple
    level_before: float
    since: tuple


def level_changes(series: Iterable[tuple[tuple, float]]) -> Iterator[Change]:
    """Changes to a higher level in a series of places and finite values, in order.

    The first ``LEARNED`` values give mean and standard deviation. What later
    values exceed the mean by, less ``TOLERATED``, adds up but never falls below 0;
    a sum above ``LIMIT`` is a change, after which the test starts afresh. If the
    first values are all equal, any higher one is a change.
    """
    usual: list[float] = []
    total, since = 0.0, None
    for at, value in series:
        if len(usual) < LEARNED:
            usual.append(value)
            continue
        if min(usual) == max(usual):
            mean = usual[0]
            total = inf if value > mean else 0.0
        else:
            mean = fmean(usual)
            total = max(0.0, total + (value - mean) / stdev(usual) - TOLERATED)
        since = (since or at) if total > 0 else None
        if total > LIMIT:
            yield Change(at, mean, since)
            usual, total, since = [], 0.0, None
