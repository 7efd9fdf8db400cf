"""Scalar column expressions: event times, exact rates, cricket overs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.schemas import RATE

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range a
# timestamp column can hold.  Values outside it are treated as unusable.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_timestamp(seconds: Column | str) -> Column:
    """Integer epoch seconds to a UTC timestamp; NULL when absent or out of range."""
    s = _col(seconds)
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def ratio(numerator: Column | str, denominator: Column | str, scale: float = 1.0) -> Column:
    """``numerator * scale / denominator`` as a double; NULL for a zero or NULL divisor."""
    num = _col(numerator).cast("double")
    if scale != 1.0:
        num = num * F.lit(float(scale))
    return F.try_divide(num, _col(denominator).cast("double"))


def rate_hundredths(numerator: Column | str, denominator: Column | str,
                    scale: int = 100) -> Column:
    """``numerator * scale / denominator`` rounded half up (away from zero) to
    hundredths, as DECIMAL(10,2); NULL for a zero or NULL divisor.

    The rounding works on the exact quotient in integer arithmetic, so a
    quotient such as 1.005 becomes 1.01 however it would print as a double.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    sign = F.signum(n) * F.signum(d)
    # hundredths = floor((|n| * scale * 100 * 2 + |d|) / (2 * |d|))
    num2 = F.abs(n) * F.lit(scale * 200) + F.abs(d)
    # The remainder goes first: a decimal division would round the quotient.
    den = F.nullif(F.abs(d) * 2, F.lit(0))
    hundredths = (num2 - num2 % den).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    hundredths = hundredths.cast("decimal(38,0)") * sign.cast("decimal(38,0)")
    value = (hundredths / F.lit(100)).try_cast(RATE)
    return F.when(d != 0, value)


def overs_to_balls(overs: Column | str) -> Column:
    """Cricket overs notation to balls: ``o.b`` means ``6 * o + b``."""
    o = _col(overs)
    whole = F.floor(o)
    return (whole * 6 + F.round((o - whole) * 10)).cast("long")


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour containing ``ts``, independent of the session zone."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(secs / 3600) * 3600)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``, independent of the session zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
