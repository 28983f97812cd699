"""Column expressions that decode and parse topic payloads.

All of them are built-in Spark expressions, so parsing stays inside
whole-stage code generation; nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits and nothing else. ``\z`` (not
# ``$``) so that a trailing carriage return or newline does not match.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

# The access-log time token: dd/MM/yyyy:HH:mm:ss with fixed-width numeric fields.
LOG_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
# (1-based position, width) of day, month, year, hour, minute and second in it.
_LOG_TIME_FIELDS = [(1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2)]

# Epoch seconds that a Spark timestamp (microseconds in a 64-bit long) can hold,
# less a day, so that the windows around an event time can be held as well.
MAX_EPOCH_SECONDS = 9_223_372_036_854 - 86_400


def decoded_line(value: Column) -> Column:
    """UTF-8 text of a binary payload; invalid bytes become U+FFFD, null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def strict_long(text: Column) -> Column:
    """BIGINT of an optional sign and ASCII digits; null for anything else or overflow."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """INT of an optional sign and ASCII digits; null for anything else or overflow."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def epoch_seconds_to_time(seconds: Column) -> Column:
    """Timestamp of whole epoch seconds; null where Spark cannot represent it."""
    return F.when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def log_time(token: Column, zone: str = "UTC") -> Column:
    """Instant of a ``dd/MM/yyyy:HH:mm:ss`` token read as wall time in ``zone``.

    Every field must have its fixed width and the date and time must exist
    (day 32, year 0, month names, brackets, hour 24 or second 60 give null).
    Independent of the session time zone.
    """
    # The pattern fixes every field's width, so once it matches, the fields
    # sit at fixed positions and plain substrings read them.
    parts = [F.substring(token, pos, width).try_cast("int") for pos, width in _LOG_TIME_FIELDS]
    day, month, year, hour, minute, second = parts
    made = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit(zone))
    return F.when(token.rlike(LOG_TIME) & (second < 60) & (year > 0), made)


BEHAVIOR_SEPARATOR = ","
ACCESS_SEPARATOR = " "


def behavior_fields(line: Column, fields: Column | None = None) -> dict[str, Column]:
    """Typed fields of a ``user_id,item_id,category_id,behavior,epoch_seconds`` line.

    ``fields`` is the line split on commas, if already at hand. Fields after
    the fifth are ignored. A field that fails its rule is null; ``ok`` says
    whether the whole line parses.
    """
    if fields is None:
        fields = F.split(line, BEHAVIOR_SEPARATOR, -1)
    user_id = strict_long(F.get(fields, 0))
    item_id = strict_long(F.get(fields, 1))
    category_id = strict_int(F.get(fields, 2))
    behavior = F.get(fields, 3)
    event_time = epoch_seconds_to_time(strict_long(F.get(fields, 4)))
    ok = (
        line.isNotNull()
        & (F.size(fields) >= 5)
        & user_id.isNotNull()
        & item_id.isNotNull()
        & category_id.isNotNull()
        & event_time.isNotNull()
    )
    return {
        "user_id": user_id,
        "item_id": item_id,
        "category_id": category_id,
        "behavior": behavior,
        "event_time": event_time,
        "ok": F.coalesce(ok, F.lit(False)),
    }


def access_fields(line: Column, zone: str = "UTC", tokens: Column | None = None) -> dict[str, Column]:
    """Typed fields of an ``ip user - dd/MM/yyyy:HH:mm:ss zone METHOD url`` line.

    ``tokens`` is the line split on spaces, if already at hand. Tokens are
    separated by single spaces (two spaces make an empty token, tabs do not
    separate); tokens after the seventh are ignored; the zone token is
    ignored and the time is read in ``zone``.
    """
    if tokens is None:
        tokens = F.split(line, ACCESS_SEPARATOR, -1)
    event_time = log_time(F.get(tokens, 3), zone)
    ok = line.isNotNull() & (F.size(tokens) >= 7) & event_time.isNotNull()
    return {
        "ip": F.get(tokens, 0),
        "user_id": F.get(tokens, 1),
        "event_time": event_time,
        "method": F.get(tokens, 5),
        "url": F.get(tokens, 6),
        "ok": F.coalesce(ok, F.lit(False)),
    }
