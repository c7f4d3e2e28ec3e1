"""Stretches of steady pace against every possible division."""

import random
from statistics import median

import numpy as np

from pitwall.plans.pace import pace_changes, steady_stretches


def divisions(n, min_laps):
    """All divisions of n laps, as tuples of stretch lengths."""
    if n < 2 * min_laps:
        return [(n,)]
    longer = [(n,)]
    for first in range(min_laps, n - min_laps + 1):
        longer += [(first, *rest) for rest in divisions(n - first, min_laps)]
    return longer


def cheapest(times, min_laps, change_ms):
    def cost(lengths):
        total, start = 0, 0
        for length in lengths:
            part = times[start:start + length]
            total += sum(abs(t - median(part)) for t in part) + change_ms
            start += length
        return total, len(lengths), [-length for length in lengths]
    return list(min(divisions(len(times), min_laps), key=cost))


def test_stretches_equal_the_cheapest_of_all_divisions():
    draw = random.Random(7)
    for _ in range(400):
        times = [draw.choice((10, 11, 14, 20, 30)) for _ in range(draw.randint(1, 13))]
        min_laps, change_ms = draw.randint(1, 4), draw.choice((0, 1, 4, 10, 25))
        got = steady_stretches(np.array(times, dtype=np.int32), min_laps, change_ms)
        assert [end - start for start, end in got] == cheapest(times, min_laps, change_ms), (times, min_laps, change_ms)


def test_one_slow_lap_changes_nothing_but_lasting_damage_does(spark):
    times = [90_000] * 6 + [150_000] + [90_100] * 6 + [None] + [97_000] * 7
    rows = [(1, 5, lap, ms) for lap, ms in enumerate(times, start=1)]
    laps = spark.createDataFrame(rows + rows[:3] + [(1, 6, 2, 91_000), (1, 7, 1, None)],
                                 "raceId bigint, driverId bigint, lap int, milliseconds int")
    assert sorted(map(tuple, pace_changes(laps).collect())) == [
        (1, 5, 1, 13, 13, 90_100.0), (1, 5, 15, 21, 7, 97_000.0), (1, 6, 2, 2, 1, 91_000.0)]
    assert pace_changes(laps.limit(0)).count() == 0
