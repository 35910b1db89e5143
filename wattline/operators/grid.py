"""Dense period grids and zero-filling.

Dashboards show every period, also empty ones. The grid is generated per
key row with ``explode`` over a literal list of bucket starts (a handful of
periods whose count is known on the driver), so no cross join is planned.
Measures are then attached with an equi-join on ``(key, period)``; adaptive
execution turns it into a broadcast join when the measured side is small
and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.periods import bucket_literal


def meter_keys(readings: DataFrame, meters: DataFrame | None = None) -> DataFrame:
    """Every ``meter_id`` in the registry or in the readings, once.

    Reports keep a row for a silent meter, so the key list comes from the
    unfiltered inputs; only the ``meter_id`` column is scanned."""
    keys = readings.select("meter_id")
    if meters is not None:
        keys = meters.select("meter_id").unionByName(keys)
    return keys.filter(F.col("meter_id").isNotNull()).distinct()


def period_grid(keys: DataFrame, starts: list[datetime], tz: str | None,
                name: str = "time") -> DataFrame:
    """One row per key row and bucket start."""
    arr = F.array(*[bucket_literal(s, tz) for s in starts])
    return keys.select(*keys.columns, F.explode(arr).alias(name))


def attach(grid: DataFrame, measures: DataFrame, on: list[str]) -> DataFrame:
    """Left join measures onto the grid; missing measures stay NULL."""
    return grid.join(measures, on, "left")
