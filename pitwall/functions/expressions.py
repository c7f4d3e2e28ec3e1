"""Scalar expressions used across ingest and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points for finishing positions 1 to 10 on the modern championship scale.
MODERN_POINTS_SCALE = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)

# Lap or session time text: minutes (one or more digits), two-digit seconds below 60, milliseconds.
LAP_TEXT_PATTERN = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})\z"

# Local start clock 'HH:mm:ss' with hours 00-23 and minutes, seconds 00-59.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def as_of_timestamp(as_of=None) -> Column:
    """The load-time stamp: a fixed instant when given, else the query's current timestamp.

    ``as_of`` may be a ``datetime`` (naive values are taken as UTC) or ISO text.
    """
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    micros = int(as_of.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def full_name(name_struct: Column) -> Column:
    """'forename surname' with one space; NULL when either part is NULL (no trimming)."""
    return F.concat(name_struct.getField("forename"), F.lit(" "), name_struct.getField("surname"))


def clock_is_valid(text: Column) -> Column:
    """True when the text is a valid 24-hour clock time 'HH:mm:ss'."""
    return F.coalesce(text.rlike(CLOCK_PATTERN), F.lit(False))


def race_start_timestamp(date: Column, time: Column) -> Column:
    """Race start as a UTC instant from a date and a local 'HH:mm:ss' clock text.

    Unreadable clocks (NULL, the marker \\N, impossible values such as 25:61:00) give NULL and
    never fail the query, independent of ANSI mode and the session time zone.
    """
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time, F.lit(" +0000"))
    return F.when(clock_is_valid(time), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss Z")))


def lap_text_ms(text: Column) -> Column:
    """Milliseconds denoted by 'M:SS.mmm' text as BIGINT; NULL for NULL, empty or other text."""
    # try_cast: an unmatched text yields '' here, which must give NULL, never an error.
    minutes = F.regexp_extract(text, LAP_TEXT_PATTERN, 1).try_cast("bigint")
    seconds = F.regexp_extract(text, LAP_TEXT_PATTERN, 2).try_cast("bigint")
    millis = F.regexp_extract(text, LAP_TEXT_PATTERN, 3).try_cast("bigint")
    return F.when(text.rlike(LAP_TEXT_PATTERN), minutes * 60000 + seconds * 1000 + millis)


def rescored_points(position: Column) -> Column:
    """Points on the modern scale for a finishing position; 0 outside 1..10 or when NULL."""
    scale = F.array(*[F.lit(p) for p in MODERN_POINTS_SCALE])
    return F.when(position.between(1, len(MODERN_POINTS_SCALE)),
                  F.element_at(scale, position.cast("int"))).otherwise(F.lit(0))
