"""Calendar parsing, calendar parts, time flags and cyclical encodings as column expressions.

Timestamps are zone-less (``timestamp_ntz``) throughout, so hours never shift with the session
time zone. Text is matched with an explicit pattern before it is turned into a timestamp:
``try_cast`` would accept a bare year, and an impossible date (Feb 30) gives null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EXPORT_TS_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}) UTC\z"

# Accepted request datetime forms.
ISO_MINUTE_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})\z"
SPACE_SECOND_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
SPACE_MINUTE_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})\z"
DATE_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2})\z"
TIME_PATTERN = r"\A(\d{2}):(\d{2})\z"

# Time flag variants (hours of the day).
NIGHT_HOURS = {"default": [22, 23, 0, 1, 2, 3, 4, 5], "late": [23, 0, 1, 2, 3, 4, 5]}
RUSH_HOURS = {
    "default": [7, 8, 9, 16, 17, 18, 19],
    "short": [7, 8, 9, 16, 17, 18],
    "long": [7, 8, 9, 17, 18, 19, 20, 21, 22],
}
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _match_ts(text: Column, pattern: str, groups: int) -> Column:
    parts = [F.regexp_extract(text, pattern, i).cast("int") for i in range(1, groups + 1)]
    while len(parts) < 6:
        parts.append(F.lit(0))
    ts = F.try_make_timestamp_ntz(parts[0], parts[1], parts[2], parts[3], parts[4], parts[5])
    # make_timestamp would roll a 60th second over into the next minute; a real time has none.
    return F.when(text.rlike(pattern) & (parts[5] < 60), ts)


def parse_export_ts(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS UTC`` to a zone-less timestamp with the same wall-clock fields; else null."""
    return _match_ts(text, EXPORT_TS_PATTERN, 6)


def parse_request_ts(text: Column, forms: tuple[str, ...] = ("iso_minute", "space_second", "space_minute")) -> Column:
    """Request datetime text in any of the accepted forms; null when none matches a real date."""
    table = {
        "iso_minute": (ISO_MINUTE_PATTERN, 5),
        "space_second": (SPACE_SECOND_PATTERN, 6),
        "space_minute": (SPACE_MINUTE_PATTERN, 5),
    }
    return F.coalesce(*[_match_ts(text, *table[f]) for f in forms])


def parse_date_time(date_text: Column, time_text: Column) -> Column:
    """Separate ``YYYY-MM-DD`` and ``HH:MM`` fields to one zone-less timestamp."""
    ok = date_text.rlike(DATE_PATTERN) & time_text.rlike(TIME_PATTERN)
    ts = F.try_make_timestamp_ntz(
        F.regexp_extract(date_text, DATE_PATTERN, 1).cast("int"),
        F.regexp_extract(date_text, DATE_PATTERN, 2).cast("int"),
        F.regexp_extract(date_text, DATE_PATTERN, 3).cast("int"),
        F.regexp_extract(time_text, TIME_PATTERN, 1).cast("int"),
        F.regexp_extract(time_text, TIME_PATTERN, 2).cast("int"),
        F.lit(0),
    )
    return F.when(ok, ts)


def calendar_parts(ts: Column) -> dict[str, Column]:
    """hour, day, month, year and weekday (Monday = 0) of a timestamp."""
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "weekday": F.weekday(ts),
    }


def assemble_timestamp(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Rebuild a zone-less timestamp from calendar parts (minute 0); null when impossible."""
    return F.try_make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0))


def day_name(ts: Column) -> Column:
    """English full weekday name ("Sunday"); ``dayname`` would give "Sun"."""
    return F.date_format(ts, "EEEE")


def flag_in(col: Column, values: list[int]) -> Column:
    """1 when the value is in the list, 0 when not, null when null."""
    return F.when(col.isNull(), F.lit(None).cast("int")).otherwise(col.isin(values).cast("int"))


def is_weekend(weekday: Column) -> Column:
    return flag_in(weekday, [5, 6])


def is_night(hour: Column, variant: str = "default") -> Column:
    return flag_in(hour, NIGHT_HOURS[variant])


def is_rush(hour: Column, variant: str = "default") -> Column:
    return flag_in(hour, RUSH_HOURS[variant])


def is_weekend_night(weekday: Column, hour: Column) -> Column:
    """Friday or Saturday 22-23, or Saturday or Sunday 0-2."""
    cond = (weekday.isin(4, 5) & hour.isin(22, 23)) | (weekday.isin(5, 6) & hour.isin(0, 1, 2))
    return F.when(weekday.isNull() | hour.isNull(), F.lit(None).cast("int")).otherwise(cond.cast("int"))


def season_label(month: Column) -> Column:
    """Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, otherwise Autumn; null month stays null."""
    return (
        F.when(month.isNull(), F.lit(None).cast("string"))
        .when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .otherwise("Autumn")
    )


def cyclical(col: Column, period: float, offset: float = 0.0) -> tuple[Column, Column]:
    """sin and cos of 2π(x - offset)/period."""
    angle = (col.cast("double") - F.lit(float(offset))) * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)
