"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_blank(c: str | Column) -> Column:
    """True for a non-NULL value other than ''. Nothing is trimmed, so ' ' passes."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """'' becomes NULL; the comparison key used where NULL and '' mean the same."""
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def null_as_empty(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(""))


def zero_fill(c: str | Column, dtype: T.DataType) -> Column:
    """A NULL measure becomes 0 of the column's type."""
    return F.coalesce(col(c), F.lit(0).cast(dtype))


def dec(value: str | int | Decimal, precision: int = 18, scale: int = 4) -> Column:
    """An exact decimal literal (``F.lit(1.5)`` would be a double)."""
    return F.lit(Decimal(str(value))).cast(T.DecimalType(precision, scale))


def as_decimal_int(c: str | Column) -> Column:
    """An integer count as decimal(20, 0), so decimal division keeps 18 fraction digits."""
    return col(c).cast(T.DecimalType(20, 0))


def div_round(num: Column, den: Column, scale: int, out: T.DecimalType | None = None) -> Column:
    """num / den rounded to ``scale`` places, halves away from zero, in decimal arithmetic.

    Integer operands are widened to decimal(20, 0); Spark then keeps at least
    14 fraction digits in the quotient, far more than any rounding here needs
    for denominators below 10^10. A non-positive denominator gives NULL.
    """
    q = F.round(num / den, scale)
    q = F.when(den > 0, q)
    return q.cast(out) if out is not None else q


def pct(num: Column, den: Column, scale: int, out: T.DecimalType | None = None) -> Column:
    """100 * num / den, rounded like :func:`div_round`."""
    return div_round(F.lit(100).cast(T.DecimalType(3, 0)) * as_decimal_int(num), as_decimal_int(den), scale, out)


def date_key(ts: str | Column) -> Column:
    """yyyymmdd integer key of a date or zone-free timestamp."""
    ts = col(ts)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def month_key(ts: str | Column) -> Column:
    """yyyymm integer key, the storage partition of the facts."""
    ts = col(ts)
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def minute_key(ts: str | Column) -> Column:
    """hhmm00 time key: the clock time cut to the minute, read as written (no zone shift)."""
    ts = col(ts)
    return (F.hour(ts) * 10000 + F.minute(ts) * 100).cast("int")


def hour_key(ts: str | Column) -> Column:
    """hh0000 time key: the clock time cut to the hour."""
    return (F.hour(col(ts)) * 10000).cast("int")


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d).cast("date"), "month")


def event_date(ts: str | Column) -> Column:
    return col(ts).cast("date")


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, with no zone applied."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col(ts))


def ntz_to_instant(ts: str | Column) -> Column:
    """The zone-free clock reading as a UTC instant (for APIs that need TIMESTAMP, e.g. watermarks)."""
    return F.timestamp_micros(ntz_micros(ts))


def instant_to_ntz(ts: str | Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(ts)), F.expr(_EPOCH_NTZ))
