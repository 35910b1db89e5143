"""Named dashboard panels over the stored readings and the meter registry.

Every panel runs at the reporting moment ``AS_OF`` in the site zone ``TZ``
(see :mod:`wattline.plans.params`) and returns one row per meter and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import reports
from wattline.plans.params import AS_OF, TZ
from wattline.plans.summaries import REPRESENTATIVE_READINGS_SQL
from wattline.sources.tables import meters, readings


def year_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Twelve local months of this year per meter, export positive."""
    return reports.year_by_month(readings(spark, root), meters(spark, root), AS_OF, TZ)


def two_years_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Local months from January last year through this month per meter."""
    return reports.two_years_by_month(readings(spark, root), meters(spark, root), AS_OF, TZ)


def year_by_month_signed(spark: SparkSession, root: str) -> DataFrame:
    """Twelve local months of this year per meter, export negative."""
    return reports.year_by_month_signed(readings(spark, root), meters(spark, root), AS_OF, TZ)


def last_n_days(spark: SparkSession, root: str) -> DataFrame:
    """Today and the 13 local days before per meter, export negative."""
    return reports.last_n_days(readings(spark, root), meters(spark, root), AS_OF, TZ, n=14)


def current_day_usage(spark: SparkSession, root: str) -> DataFrame:
    """Live import and (negative) export since local midnight, every meter."""
    return reports.current_period_usage(readings(spark, root), meters(spark, root),
                                        AS_OF, "day", TZ)


def current_month_usage(spark: SparkSession, root: str) -> DataFrame:
    """Live import and (negative) export since the local first of the month."""
    return reports.current_period_usage(readings(spark, root), meters(spark, root),
                                        AS_OF, "month", TZ)


# ---------------------------------------------------------------- SQL ----

_KEYS = "SELECT meter_id FROM meters UNION SELECT meter_id FROM readings"


def _grid_sql(first: str, last: str, step: str, unit: str, cols: str) -> str:
    """Meter x period grid with first/last per register, DuckDB flavour."""
    return f"""
WITH rep AS ({REPRESENTATIVE_READINGS_SQL}),
keys AS ({_KEYS}),
periods AS (SELECT unnest(generate_series(TIMESTAMP '{first}', TIMESTAMP '{last}',
                                         INTERVAL {step})) AS time),
r AS (SELECT *, date_trunc('{unit}', timezone('Europe/Amsterdam', tm)) AS time FROM rep),
a AS (SELECT meter_id, time,
        {", ".join(f"arg_min_null({c}, tm) AS f_{c}, arg_max_null({c}, tm) AS l_{c}" for c in cols.split())}
      FROM r WHERE time BETWEEN TIMESTAMP '{first}' AND TIMESTAMP '{last}' GROUP BY ALL)
SELECT * FROM keys CROSS JOIN periods LEFT JOIN a USING (meter_id, time)
"""


YEAR_BY_MONTH_SQL = f"""
WITH g AS ({_grid_sql("2024-01-01", "2024-12-01", "1 MONTH", "month", "net p1 p2 n1 n2")})
SELECT meter_id, time, f_net AS min_net, l_net AS max_net, l_net - f_net AS total,
  coalesce(l_p1 - f_p1, 0) AS p1, coalesce(l_p2 - f_p2, 0) AS p2,
  coalesce(l_n1 - f_n1, 0) AS n1, coalesce(l_n2 - f_n2, 0) AS n2
FROM g
"""

TWO_YEARS_BY_MONTH_SQL = f"""
WITH g AS ({_grid_sql("2023-01-01", "2024-11-01", "1 MONTH", "month", "net p1 p2 n1 n2")})
SELECT meter_id, time, f_net AS min_net, l_net AS max_net, l_net - f_net AS total,
  coalesce(l_p1 - f_p1, 0) AS p1, coalesce(l_p2 - f_p2, 0) AS p2,
  coalesce(l_n1 - f_n1, 0) AS n1, coalesce(l_n2 - f_n2, 0) AS n2
FROM g
"""

YEAR_BY_MONTH_SIGNED_SQL = f"""
WITH g AS ({_grid_sql("2024-01-01", "2024-12-01", "1 MONTH", "month", "p1 p2 n1 n2")})
SELECT meter_id, time,
  coalesce(l_p1 - f_p1, 0) AS p1, coalesce(l_p2 - f_p2, 0) AS p2,
  coalesce(f_n1 - l_n1, 0) AS n1, coalesce(f_n2 - l_n2, 0) AS n2
FROM g
"""

LAST_N_DAYS_SQL = f"""
WITH g AS ({_grid_sql("2024-11-02", "2024-11-15", "1 DAY", "day", "p1 p2 n1 n2")}),
v AS (SELECT meter_id, time,
        coalesce(l_p1 - f_p1, 0) AS p1, coalesce(l_p2 - f_p2, 0) AS p2,
        coalesce(f_n1 - l_n1, 0) AS n1, coalesce(f_n2 - l_n2, 0) AS n2 FROM g)
SELECT *, p1 + p2 AS pos, n1 + n2 AS neg FROM v
"""


def _live_sql(start: str, unit: str) -> str:
    return f"""
WITH g AS ({_grid_sql(start, start, "1 DAY", unit, "p1 p2 n1 n2")})
SELECT meter_id, time,
  coalesce(l_p1 - f_p1, 0) + coalesce(l_p2 - f_p2, 0) AS from_net,
  coalesce(f_n1 - l_n1, 0) + coalesce(f_n2 - l_n2, 0) AS to_net
FROM g
"""


CURRENT_DAY_USAGE_SQL = _live_sql("2024-11-15", "day")
CURRENT_MONTH_USAGE_SQL = _live_sql("2024-11-01", "month")
