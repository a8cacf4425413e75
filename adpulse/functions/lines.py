"""Parsing and encoding of wire lines: six tab-separated fields.

A line is ``event_ms TAB ip TAB user_id TAB ad_id TAB province TAB city``.
Extra fields are ignored. Fields are kept exactly as written (no trimming,
case change or Unicode normalisation). All of it is built-in Spark
expressions, so parsing runs vectorised inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.schema import MAX_EVENT_MS, TEXT_FIELDS

# Reasons a record is rejected, in the order they are tested.
REJECT_REASONS = ("empty", "too_few_fields", "empty_field", "bad_time")


def split_fields(value: Column) -> Column:
    """Split on the tab character only, keeping trailing empty fields."""
    return F.split(value, "\t", -1)


def _event_ms(first: Column) -> Column:
    """The time in milliseconds, or null if the text is anything but ASCII digits or the time is too late.

    A number that is written back without its leading zeros had digits only; this takes no regular expression.
    """
    ms, significant = first.try_cast("long"), F.ltrim(first, F.lit("0"))
    only_digits = (significant == ms.cast("string")) | (significant == F.lit(""))
    return F.when(ms.between(0, MAX_EVENT_MS) & only_digits, ms)


def reject_reason(value: Column, parts: Column | None = None) -> Column:
    """The first test a record value fails, or null when it is accepted.

    Order: 'empty' (null or ''), 'too_few_fields' (< 6 tab fields),
    'empty_field' (one of fields 2 to 6 empty), 'bad_time' (field 1 is not
    ASCII digits or exceeds 9999-12-31 23:59:59.999 UTC). ``parts`` may pass
    an already split value.
    """
    parts = split_fields(value) if parts is None else parts
    any_empty = F.lit(False)
    for i in range(1, 6):
        any_empty = any_empty | (F.get(parts, i) == F.lit(""))
    return (
        F.when(value.isNull() | (value == F.lit("")), F.lit("empty"))
        .when(F.size(parts) < 6, F.lit("too_few_fields"))
        .when(any_empty, F.lit("empty_field"))
        .when(_event_ms(F.get(parts, 0)).isNull(), F.lit("bad_time"))
    )


def parse_value(value: Column, parts: Column | None = None) -> list[Column]:
    """Unnamed columns event_time, ip, user_id, ad_id, province, city of a line.

    Only meaningful where ``reject_reason`` is null; elsewhere event_time is null.
    """
    parts = split_fields(value) if parts is None else parts
    return [F.timestamp_millis(_event_ms(F.get(parts, 0)))] + [F.get(parts, i + 1) for i in range(len(TEXT_FIELDS))]


def encode_line(event_time: str | Column = "event_time") -> Column:
    """The wire line of a parsed click: epoch milliseconds then the five texts."""
    ts = F.col(event_time) if isinstance(event_time, str) else event_time
    return F.concat_ws("\t", F.unix_millis(ts).cast("string"), *[F.col(c) for c in TEXT_FIELDS])
