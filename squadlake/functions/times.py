"""Time parsing and formatting for the provenance envelope."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 spellings the feed uses: seconds precision, an optional 1-6 digit fraction, UTC as Z or +00:00.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)\z"

# Text form written into new envelopes: microseconds and a trailing Z.
ISO_UTC_FORMAT = "%Y-%m-%dT%H:%M:%S.%fZ"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso_utc(col: Column | str) -> Column:
    """ISO-8601 UTC text -> timestamp; any other spelling (or an impossible date) -> NULL.

    The text is taken exactly: no trimming, so a padded value is rejected.
    """
    c = _c(col)
    return F.when(c.rlike(ISO_UTC_PATTERN), c.try_cast("timestamp"))


def format_iso_utc(at: _dt.datetime) -> str:
    """Render a run time as UTC ISO-8601 text with microseconds and a trailing ``Z``."""
    if at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    return at.astimezone(_dt.timezone.utc).strftime(ISO_UTC_FORMAT)


def run_time(at: _dt.datetime | None = None) -> _dt.datetime:
    """One timezone-aware instant per run; callers inject ``at`` for reproducible output."""
    if at is None:
        return _dt.datetime.now(_dt.timezone.utc)
    if at.tzinfo is None:
        return at.replace(tzinfo=_dt.timezone.utc)
    return at


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), _c(ts).cast("timestamp_ntz")))
