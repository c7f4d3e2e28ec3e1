"""Where a driver's pace changed for good within a race."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.dedupe import unique_laps
from pitwall.plans._jobs import reads

IMPOSSIBLE = 1 << 60


def steady_stretches(times: np.ndarray, min_laps: int, change_ms: int) -> list[tuple[int, int]]:
    """The cheapest division of lap times into stretches, as (start, end) with ``end`` excluded.

    A division costs each lap's distance from its stretch's median, plus ``change_ms`` for each stretch.
    Of equally cheap ones, the one with the fewest stretches counts, then the one with longer early ones.

    Worked out from the last lap back. A median can be taken from the times themselves, so each lap keeps
    the least cost for every such level at once: the work is the square of the number of laps.
    """
    n = len(times)
    if n < 2 * min_laps:
        return [(0, n)]
    unit = n + 1  # costs are counted in units, the number of stretches below one unit
    new_stretch = change_ms * unit + 1
    times = times.astype(np.int64)
    away = np.abs(times[:, None] - np.unique(times)[None, :]) * unit
    before = np.vstack([np.zeros_like(away[:1]), np.cumsum(away, axis=0)])
    best = np.full(n + 1, IMPOSSIBLE)  # the cost from a lap on, if a stretch starts there
    best[n] = 0
    lasting = np.full((n + 1, away.shape[1]), IMPOSSIBLE)  # the same inside a stretch that may end, by level
    for lap in range(n - 1, -1, -1):
        lasting[lap] = away[lap] + np.minimum(lasting[lap + 1], best[lap + 1])
        free = lap + min_laps - 1  # the first lap after which a stretch from here may end
        if free < n:
            best[lap] = (before[free] - before[lap] + lasting[free]).min() + new_stretch
    stretches, start = [], 0
    while start < n:
        cost = (before[start + min_laps:] - before[start]).min(axis=1) + best[start + min_laps:] + new_stretch
        end = start + min_laps + int(np.flatnonzero(cost == best[start])[-1])
        stretches.append((start, end))
        start = end
    return stretches


@reads("lap_times")
def pace_changes(lap_times: DataFrame, min_laps: int = 5, change_ms: int = 2000) -> DataFrame:
    """Stretches of steady pace for each driver and race, with their median lap time.

    A new stretch starts where damage, rain or a neutralised phase changed the pace for at least
    ``min_laps`` laps; a single slow lap starts none. A larger ``change_ms`` gives fewer stretches.
    Laps without a time are left out. One row holds the laps of one driver in one race.
    """
    races = (unique_laps(lap_times).where("milliseconds IS NOT NULL").groupBy("raceId", "driverId")
             .agg(F.sort_array(F.collect_list(F.struct("lap", "milliseconds"))).alias("laps"))
             .select("raceId", "driverId", "laps.lap", "laps.milliseconds"))

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [(race, driver, laps[start], laps[end - 1], end - start, float(np.median(times[start:end])))
                 for race, driver, laps, times in batch.itertuples(index=False)
                 for start, end in steady_stretches(times, min_laps, change_ms)],
                columns=["race_id", "driver_id", "first_lap", "last_lap", "laps", "median_ms"])

    return races.mapInPandas(divide, "race_id bigint, driver_id bigint, first_lap int, last_lap int, "
                                     "laps bigint, median_ms double")
