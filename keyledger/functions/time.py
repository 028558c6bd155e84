"""Time expressions: zoned text to instants, UTC text, epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard UTC offsets of the zone abbreviations that transaction times may carry.
ZONE_OFFSETS = {
    "UTC": "+00:00",
    "GMT": "+00:00",
    "EST": "-05:00",
    "EDT": "-04:00",
    "CST": "-06:00",
    "CDT": "-05:00",
    "MST": "-07:00",
    "MDT": "-06:00",
    "PST": "-08:00",
    "PDT": "-07:00",
    "CET": "+01:00",
    "CEST": "+02:00",
}

_ZONED = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ([A-Za-z]+)\z"


def zoned_text_to_instant(text: Column, offsets: dict[str, str] | None = None) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss ZZZ`` to an instant.

    The abbreviation is looked up in an explicit table of offsets; an unknown
    abbreviation, a missing zone or an impossible date gives null.  The result
    does not depend on the session time zone.
    """
    table = offsets or ZONE_OFFSETS
    local = F.regexp_extract(text, _ZONED, 1)
    zone = F.regexp_extract(text, _ZONED, 2)
    zone_map = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    offset = F.try_element_at(zone_map, zone)
    return F.try_to_timestamp(F.concat(local, F.lit(" "), offset), F.lit("yyyy-MM-dd HH:mm:ss XXX"))


def not_before_epoch(ts: Column) -> Column:
    """The instant, but never earlier than 1970-01-01 00:00:00 UTC."""
    return F.greatest(ts, F.timestamp_seconds(F.lit(0)))


def utc_text(ts: Column, suffix: str = " UTC") -> Column:
    """Format an instant as ``yyyy-MM-dd HH:mm:ss`` in UTC plus ``suffix``.

    Built from epoch arithmetic and a date, so the session time zone plays no part.
    """
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    days = F.floor(secs / F.lit(86400))
    of_day = secs - days * F.lit(86400)
    date = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(date, "yyyy-MM-dd"), F.lit(" "),
        two(F.floor(of_day / 3600)), F.lit(":"),
        two(F.floor((of_day % 3600) / 60)), F.lit(":"),
        two(of_day % 60), F.lit(suffix),
    )
