"""Register columns, tie-breaking order and usage expressions.

A meter reports cumulative registers, so usage in a period is the value at
the period's latest reading minus the value at its earliest. "Earliest" and
"latest" go by device time ``tm``. Several stored rows can share a
``(meter_id, tm)`` key (a retried insert, a copied row); the row that
represents the key is the earliest ``ingested_at``, then the lowest ``id``
(NULL last), then the lowest ``pwr`` (NULL last), then the lowest register
values. Both ends of a period use that representative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five electricity registers kept in the summaries, in table order.
SUMMARY_REGISTERS = ("net", "p1", "p2", "n1", "n2")
# Registers whose drops are reported as counter resets.
COUNTER_REGISTERS = ("p1", "p2", "n1", "n2", "gas")
# Value columns compared when two stored copies of a key are checked.
VALUE_COLUMNS = ("net", "pwr", "p1", "p2", "n1", "n2", "gas")

DEC = "decimal(18,3)"


# Columns that settle which stored row represents a (meter_id, tm) key, in
# order of precedence; each prefers the lowest value, NULL last. The stated
# rule stops at pwr; the register values settle rows equal in all of those.
TIE_COLUMNS = ("ingested_at", "id", "pwr", "net", "p1", "p2", "n1", "n2", "gas")
# Picking a whole stored row also settles rows that differ only in the
# rarely filled pulse, gas-stamp and water columns.
ROW_TIE_COLUMNS = (*TIE_COLUMNS, "ts0", "cs0", "ps0", "gts", "wtr", "wts", "uid")


def _reversed(name: str, dtype: str) -> Column:
    c = F.col(name)
    if dtype == "timestamp":
        return F.bitwise_not(F.unix_micros(c))
    if dtype.startswith("decimal"):
        return -c
    return F.bitwise_not(c)


def earliest_key(dtypes: dict[str, str] | None = None, ties=TIE_COLUMNS) -> Column:
    """Ordering whose minimum is the earliest reading, ties by representative."""
    fields = [F.col("tm").alias("tm")]
    for i, c in enumerate(_present(dtypes, ties)):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*fields)


def latest_key(dtypes: dict[str, str] | None = None) -> Column:
    """Ordering whose maximum is the latest reading, ties by representative."""
    types = _types(dtypes)
    fields = [F.col("tm").alias("tm")]
    for i, c in enumerate(_present(dtypes)):
        fields += [F.col(c).isNotNull().alias(f"n{i}"), _reversed(c, types[c]).alias(f"v{i}")]
    return F.struct(*fields)


_READINGS_TYPES = {"ingested_at": "timestamp", "id": "bigint", "pwr": "int",
                   "net": "decimal(18,3)", "p1": "decimal(18,3)", "p2": "decimal(18,3)",
                   "n1": "decimal(18,3)", "n2": "decimal(18,3)", "gas": "decimal(18,3)"}


def _types(dtypes: dict[str, str] | None) -> dict[str, str]:
    return _READINGS_TYPES if dtypes is None else dtypes


def _present(dtypes: dict[str, str] | None, ties=TIE_COLUMNS) -> list[str]:
    types = _types(dtypes)
    return [c for c in ties if c in types]


def representative_order() -> list[Column]:
    """Sort order within one ``(meter_id, tm)`` key: the first row represents it."""
    return [F.col(c).asc_nulls_last() for c in TIE_COLUMNS]


def first_last_aggs(cols: tuple[str, ...] | list[str],
                    dtypes: dict[str, str] | None = None) -> list[Column]:
    """Two aggregates carrying each column's value at the earliest and the
    latest reading of the group (NULLs in those rows are kept, not skipped).
    ``dtypes`` names the input's columns when it is not a readings table."""
    vals = F.struct(*[F.col(c).alias(c) for c in cols]).alias("v")
    return [F.min(F.struct(earliest_key(dtypes).alias("k"), vals)).alias("_first"),
            F.max(F.struct(latest_key(dtypes).alias("k"), vals)).alias("_last")]


def unpack_first_last(cols: tuple[str, ...] | list[str]) -> list[Column]:
    """Columns ``first_x, last_x`` for each ``x`` from :func:`first_last_aggs`."""
    out: list[Column] = []
    for c in cols:
        out.append(F.col(f"_first.v.{c}").alias(f"first_{c}"))
        out.append(F.col(f"_last.v.{c}").alias(f"last_{c}"))
    return out


def dec(c: Column) -> Column:
    return c.cast(DEC)


def delta(reg: str) -> Column:
    """``last - first`` of one register; NULL when either end is NULL."""
    return dec(F.col(f"last_{reg}") - F.col(f"first_{reg}"))


def import_usage(zero_fill: bool = True) -> Column:
    """Import over the period: p1 plus p2 usage."""
    p1, p2 = delta("p1"), delta("p2")
    if zero_fill:
        return dec(F.coalesce(p1, F.lit(0)) + F.coalesce(p2, F.lit(0)))
    return dec(p1 + p2)


def export_usage(sign: int = 1, zero_fill: bool = True) -> Column:
    """Export over the period (n1 plus n2); ``sign=-1`` reports it negative."""
    if sign not in (1, -1):
        raise ValueError("sign must be 1 or -1")
    if sign == 1:
        n1, n2 = delta("n1"), delta("n2")
    else:
        n1 = dec(F.col("first_n1") - F.col("last_n1"))
        n2 = dec(F.col("first_n2") - F.col("last_n2"))
    if zero_fill:
        return dec(F.coalesce(n1, F.lit(0)) + F.coalesce(n2, F.lit(0)))
    return dec(n1 + n2)


def signed_delta(reg: str, sign: int, zero_fill: bool) -> Column:
    """One register's usage with the report's sign and NULL rule."""
    d = delta(reg) if sign == 1 else dec(F.col(f"first_{reg}") - F.col(f"last_{reg}"))
    return dec(F.coalesce(d, F.lit(0))) if zero_fill else d


def null_safe_differs(left: str, right: str, cols: tuple[str, ...]) -> Column:
    """True when any value column differs between two prefixed row images,
    NULL equal to NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond
