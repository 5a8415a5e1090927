"""Timestamp parsing and calendar labels (all in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_timestamp(text: Column) -> Column:
    """Full ISO-8601 parse honouring fraction and offset, as a UTC instant.

    Empty, NULL or unparseable text (such as ``dd/MM/yyyy HH:mm``) gives
    NULL instead of failing the job.  So does text without a date or a time
    of day, which a plain cast would complete with today or midnight.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), trimmed).try_cast("timestamp")


def parse_timestamp_seconds(text: Column) -> Column:
    """First 19 characters read as ``yyyy-MM-ddTHH:mm:ss`` in UTC.

    Fraction and offset are discarded, so ``...23:30:00.5-05:00`` stays
    23:30:00.  Text not of that form gives NULL.
    """
    head = F.substring(text, 1, 19)
    return F.when(
        head.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
        F.try_to_timestamp(head, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant (session time zone is pinned to UTC)."""
    return F.to_date(ts)


def day_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def month_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")
