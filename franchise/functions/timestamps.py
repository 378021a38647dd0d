"""Column expressions for the 14-digit timestamps of the edit database.

All times are UTC wall-clock values held as ``TIMESTAMP_NTZ``, so no result
depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from franchise.rules import CALENDAR, Rules, whole_seconds

TS14 = "yyyyMMddHHmmss"
EPOCH = datetime(1970, 1, 1)


def parse_ts14(c: Column | str, what: str = "timestamp") -> Column:
    """Parse ``yyyyMMddHHmmss`` text; null stays null, anything else that is
    not 14 digits of a real date and time raises an error."""
    c = F.col(c) if isinstance(c, str) else c
    malformed = F.raise_error(F.concat(F.lit(f"malformed {what}: '"), c, F.lit("'"))).cast("timestamp_ntz")
    # Without ANSI mode an impossible date parses to null.
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        F.length(c) == 14, F.coalesce(F.to_timestamp_ntz(c, F.lit(TS14)), malformed)
    ).otherwise(malformed)


def parse_optional_ts14(c: Column | str, what: str = "timestamp") -> Column:
    """As :func:`parse_ts14`, but the empty string also means missing."""
    c = F.col(c) if isinstance(c, str) else c
    return parse_ts14(F.nullif(c, F.lit("")), what)


def format_ts14(c: Column | str) -> Column:
    return F.date_format(c, TS14)


def ts_literal(instant: datetime) -> Column:
    return F.lit(whole_seconds(instant)).cast("timestamp_ntz")


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of an NTZ timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), c)


def from_epoch_seconds(c: Column) -> Column:
    """Inverse of :func:`epoch_seconds` for a whole number of seconds."""
    return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), c.cast("decimal(18,6)"))


def seconds_of_day(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def after_run(c: Column, run_time: time) -> Column:
    """Whether a timestamp lies after ``run_time`` on its day."""
    return seconds_of_day(c) > run_time.hour * 3600 + run_time.minute * 60 + run_time.second


def run_date(c: Column, run_time: time) -> Column:
    """Date of the first daily run, at ``run_time``, that is not before ``c``."""
    return F.date_add(F.to_date(c), after_run(c, run_time).cast("int"))


def run_label(c: Column | str) -> Column:
    """``d. MMMM yyyy, H:mm:ss (UTC)`` with English month names."""
    return F.concat(F.date_format(c, "d. MMMM yyyy, H:mm:ss"), F.lit(" (UTC)"))


def history_date(c: Column | str) -> Column:
    return F.date_format(c, "yyyy/MM/dd")


def shift_days(c: Column, days: int) -> Column:
    """Fixed-length cutoff: ``days`` times 24 hours earlier."""
    return c - F.make_dt_interval(F.lit(days))


def shift_months(c: Column, months: int) -> Column:
    """Calendar cutoff: same day and time ``months`` calendar months earlier.

    When that day does not exist (30 February), the cutoff is 23:59:59 on the
    last day of the target month, so that it compares like the digit string
    ``yyyyMM30HHmmss`` would.
    """
    day = F.to_date(c)
    target = F.add_months(day, -months)
    same_day = F.dayofmonth(target) == F.dayofmonth(day)
    end_of_target = F.make_timestamp_ntz(
        F.year(target), F.month(target), F.dayofmonth(target), F.lit(23), F.lit(59), F.lit(59)
    )
    same_time = F.make_timestamp_ntz(
        F.year(target), F.month(target), F.dayofmonth(target), F.hour(c), F.minute(c), F.second(c)
    )
    return F.when(same_day, same_time).otherwise(end_of_target)


def recent_cutoff(as_of: Column, rules: Rules) -> Column:
    if rules.cutoff_mode == CALENDAR:
        return shift_months(as_of, 12 * rules.recent_years)
    return shift_days(as_of, rules.recent_days)


def tenure_cutoff(as_of: Column, rules: Rules) -> Column:
    if rules.cutoff_mode == CALENDAR:
        return shift_months(as_of, rules.tenure_months)
    return shift_days(as_of, rules.tenure_days)
