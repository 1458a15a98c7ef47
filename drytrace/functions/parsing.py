"""Parsing of the lab's text dialects into typed columns.

Protocols and loggers write day-first times (``25.11.2025 9:04``), sheets write
numbers with a decimal comma (``26,6``), impulse keys carry a unit (``360 s``)
and logger serials keep leading zeros.  Each helper returns a ``Column`` so the
work stays in Spark's generated code; strict helpers raise on text they cannot
read instead of silently producing nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time formats of the inputs and outputs (Spark datetime patterns).
PROTOCOL_TIME_FORMAT = "d.M.yyyy H:mm"  # run and logger protocols, padding optional
LOGGER_TIME_FORMAT = "d.M.yyyy H:mm:ss"  # USB logger lines
RESULT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"  # written result files
TICK_LABEL_FORMAT = "yyyy-MM-dd HH:mm"  # chart axis labels

# Origin of the integer time bins used to turn range joins into equi-joins.
BIN_ORIGIN = "2000-01-01 00:00:00"

# Status spellings: surrounding blanks and tabs are dropped, case is ignored,
# and the German word for a fault maps to the English one.
STATUS_WHITESPACE = " \t"
STATUS_ALIASES = {"STÖRUNG": "FAULT"}
STATUS_UNKNOWN = "UNKNOWN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """The trimmed text, or null when it is null or blank."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def _strict(text: Column, value: Column, kind: str, type_name: str) -> Column:
    """``value`` where ``text`` is not null, failing the job when it could not be read."""
    fail = F.raise_error(F.concat(F.lit(f"unparsable {kind}: "), text)).cast(type_name)
    return F.when(text.isNotNull(), F.coalesce(value, fail))


def parse_day_first(c: Column | str, fmt: str = PROTOCOL_TIME_FORMAT) -> Column:
    """Parse trimmed day-first text into ``timestamp_ntz``; null or blank gives null.

    Any other unreadable text fails the job, whatever the session's ANSI setting.
    """
    t = blank_to_null(c)
    return _strict(t, F.to_timestamp_ntz(t, F.lit(fmt)), "time", "timestamp_ntz")


def decimal_comma(c: Column | str) -> Column:
    """Decimal-comma text (``26,6``) as a double; null or blank gives null, other text fails."""
    t = F.translate(blank_to_null(c), ",", ".")
    return _strict(t, t.try_cast("double"), "number", "double")


def decimal_comma_exact(c: Column | str, precision: int = 18, scale: int = 6) -> Column:
    """Decimal-comma text as an exact decimal, for differences that must not drift."""
    type_name = f"decimal({precision},{scale})"
    t = F.translate(blank_to_null(c), ",", ".")
    return _strict(t, t.try_cast(type_name), "number", type_name)


def leading_digits(c: Column | str) -> Column:
    """Integer from the leading digits of the trimmed text (``' 360 s'`` -> 360), else null."""
    digits = F.regexp_extract(F.trim(_col(c)), r"^(\d+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def sensor_name(serial: Column | str) -> Column:
    """``Sensor_<n>`` from a logger serial, ``n`` its integer value (``' 007'`` -> ``Sensor_7``)."""
    n = F.trim(_col(serial)).try_cast("long")
    return F.when(n.isNotNull(), F.concat(F.lit("Sensor_"), n.cast("string")))


def normalise_status(c: Column | str) -> Column:
    """Machine status with blanks and tabs trimmed, upper-cased and aliases unified."""
    s = F.upper(F.trim(_col(c), F.lit(STATUS_WHITESPACE)))
    out = F.when(s.isNull() | (s == ""), F.lit(STATUS_UNKNOWN))
    for alias, canonical in STATUS_ALIASES.items():
        out = out.when(s == alias, F.lit(canonical))
    return out.otherwise(s)


def time_bin(c: Column | str, bin_seconds: int) -> Column:
    """Integer bin of a ``timestamp_ntz``: whole ``bin_seconds`` since a fixed origin.

    Computed from the wall-clock fields (days since the origin date, hour,
    minute, second), so no session time zone is involved and bins are
    monotone in time: a closed interval touches a contiguous range of bins and
    a point lies in exactly one.
    """
    t = _col(c)
    secs = (
        F.datediff(F.to_date(t), F.lit(BIN_ORIGIN[:10]).cast("date")).cast("long") * 86400
        + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    )
    return F.floor(secs / F.lit(bin_seconds)).cast("long")


def wall_micros(c: Column | str) -> Column:
    """Microseconds of a ``timestamp_ntz`` since the bin origin, from its wall-clock fields.

    Differences of these values are plain wall-clock durations: no session
    time zone (and so no daylight-saving shift) enters them.
    """
    t = _col(c)
    days = F.datediff(F.to_date(t), F.lit(BIN_ORIGIN[:10]).cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), t)  # seconds with their fraction
    return (days * 86_400_000_000 + F.hour(t).cast("long") * 3_600_000_000
            + F.minute(t).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock microseconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return wall_micros(end) - wall_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end``, truncated toward zero."""
    return (micros_between(start, end) / F.lit(1_000_000)).cast("long")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole wall-clock minutes from ``start`` to ``end``, truncated toward zero."""
    return (micros_between(start, end) / F.lit(60_000_000)).cast("long")
