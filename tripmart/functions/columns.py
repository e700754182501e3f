"""Column expressions for casts, time arithmetic and exact rounding.

Money in the trip data has at most two decimals, so sums and means are taken in
whole cents. Ratios are rounded half away from zero on the exact quotient of two
integers, which keeps results identical to any engine doing exact arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons against NTZ columns stay pushable."""
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def epoch_micros_to_timestamp(c) -> Column:
    """Epoch microseconds (a whole number) as a wall-clock TIMESTAMP_NTZ, no zone applied."""
    return F.timestamp_add("MICROSECOND", _col(c).cast("bigint"), ntz(_EPOCH))


def to_whole_number(c) -> Column:
    """A number as BIGINT, rounding a fractional value half away from zero; NULL if it does not fit."""
    c = _col(c)
    return F.round(c, 0).try_cast("bigint")


def zero_to_null(c) -> Column:
    c = _col(c)
    return F.when(c != 0, c)


def wall_clock_seconds(c) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock timestamp (fraction dropped).

    Built from the date and the hour, minute and second fields, so no session time zone
    or daylight shift enters (timestamp arithmetic would resolve through the session zone).
    """
    c = _col(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * F.lit(86400) + F.hour(c) * F.lit(3600) + F.minute(c) * F.lit(60) + F.second(c)


def duration_minutes(start, end) -> Column:
    """Minutes between two timestamps, counting second boundaries crossed (both truncated to seconds)."""
    return (wall_clock_seconds(end) - wall_clock_seconds(start)).cast("double") / F.lit(60.0)


def tip_percent(tip, fare) -> Column:
    """Tip as a percent of fare in double arithmetic, rounded half up to 2 places; NULL on a zero fare."""
    fare = _col(fare)
    return F.round(_col(tip) / F.when(fare != 0, fare) * F.lit(100.0), 2)


def cents(c) -> Column:
    """A dollar amount with at most two decimals as whole cents (BIGINT)."""
    return F.round(_col(c) * F.lit(100.0), 0).cast("bigint")


def ratio_half_up(num, den, places: int) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, exact for whole-number inputs.

    Computed in decimal(38, 0) integer arithmetic, so no intermediate rounding occurs.
    NULL when den is 0 or NULL.
    """
    scale = 10 ** places
    n = _col(num).cast("decimal(38,0)") * F.lit(scale).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    q = (F.lit(2).cast("decimal(38,0)") * F.abs(n) + F.abs(d)).cast("decimal(38,0)")
    twice = (F.lit(2).cast("decimal(38,0)") * F.abs(d)).cast("decimal(38,0)")
    # Decimal division rounds its quotient, so only an exact multiple is divided.
    mag = F.floor((q - q % twice).cast("decimal(38,0)") / twice)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, (sign * mag).cast("double") / F.lit(float(scale)))


def percent_half_up(part, whole, places: int = 2) -> Column:
    """part / whole * 100 rounded half up on the exact ratio; NULL when whole is 0."""
    return ratio_half_up(_col(part).cast("decimal(38,0)") * F.lit(100).cast("decimal(38,0)"), whole, places)


def mean_cents_half_up(sum_cents, n, places: int = 2) -> Column:
    """Exact mean in dollars of amounts summed in cents, rounded half up to ``places``."""
    return ratio_half_up(sum_cents, _col(n).cast("decimal(38,0)") * F.lit(100).cast("decimal(38,0)"), places)


def month_start(c) -> Column:
    """First instant of the timestamp's month, as TIMESTAMP_NTZ (calendar arithmetic, no zone)."""
    return F.trunc(F.to_date(_col(c)), "month").cast("timestamp_ntz")


def add_days(c, n: int) -> Column:
    """Shift a date by n days, or a timestamp by n days keeping its time of day."""
    return _col(c) + F.expr(f"INTERVAL '{int(n)}' DAY")


def synthetic_number(key, seed: int, lo: int, hi: int, salt: str = "") -> Column:
    """A whole number in [lo, hi], drawn reproducibly from a hash of the seed and a row key."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), _col(key))
    return F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))


def text_prefix(c, n: int) -> Column:
    """The first n characters (not bytes) of a string."""
    return F.substring(_col(c), 1, n)


def cast_value(c, type_name: str) -> Column:
    """Cast for loads: whole numbers round half away from zero; anything that does not fit is NULL."""
    if type_name in ("bigint", "long", "number"):
        return F.round(_col(c).try_cast("decimal(38,9)"), 0).try_cast("bigint")
    return _col(c).try_cast(type_name)


# Three-letter English day names, in the order of dayofweek() (1 = Sunday).
DAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
# Three-letter English month names, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def day_name(d) -> Column:
    """Three-letter English day name of a date or timestamp (Mon), by array lookup, not formatting."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(_col(d)))


def month_name(d) -> Column:
    """Three-letter English month name of a date or timestamp (Jan)."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(_col(d)))


def date_and_hour(ts) -> tuple[Column, Column]:
    """The calendar date and the hour of day (0-23) of a timestamp."""
    return F.to_date(_col(ts)), F.hour(_col(ts))


def calendar_names(d) -> tuple[Column, Column, Column]:
    """Three-letter English day and month names (Mon, Jan) and the weekend flag (Sat or Sun)."""
    day = day_name(d)
    return day, month_name(d), day.isin("Sat", "Sun")


def calendar_parts(d) -> tuple[Column, Column, Column, Column, Column]:
    """Year, month, day of month, ISO week of year and quarter of a date."""
    d = _col(d)
    return F.year(d), F.month(d), F.dayofmonth(d), F.weekofyear(d), F.quarter(d)
