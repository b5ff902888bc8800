"""Strict casts and the guarded arithmetic the feature tables use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z:
# event times outside this range are not timestamps.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def strict_cast(text: Column, type_name: str, what: str) -> Column:
    """Cast text to a number; NULL stays NULL and text that is not a number fails the job.

    The failure does not depend on the session's ANSI setting.
    """
    value = text.try_cast(type_name)
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not a number: "), text)),
    ).otherwise(value)


def strict_double(text: Column, what: str = "value") -> Column:
    return strict_cast(text, "double", what)


def event_ms(text: Column) -> Column:
    """Exchange event time: integer epoch ms, NULL when missing or outside years 1-9999."""
    ms = strict_cast(text, "bigint", "event time")
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), ms)


def ms_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


# Spark repeats an expression wherever it is named, and nested guards multiply.  So each
# guard names its argument as seldom as it can: NaN counts as greater than infinity, and
# the logarithm of a number that is not positive is NULL.

def finite(x: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL or the result is not finite."""
    return finite(F.when(den != 0, num / den))


def safe_log_ratio(num: Column, den: Column) -> Column:
    """ln(num / den), NULL when the ratio is not a positive finite number."""
    return F.log(safe_div(num, den))


def pct_change(first: Column, last: Column) -> Column:
    """(last - first) / first * 100, NULL when first is 0 or either side is NULL."""
    return F.when(first != 0, (last - first) / first * F.lit(100.0))
