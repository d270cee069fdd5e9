"""Audit column expressions for the timestamp and user of a change."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_or_now(timestamp: datetime | None = None) -> Column:
    """Return `timestamp` as a TIMESTAMP_NTZ, defaulting to the session's current local time.

    The value is passed as a string to avoid time zone conversion by Python or the Spark session.
    """
    if timestamp is None:
        return F.localtimestamp()
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def user_or_current(user: str | None = None) -> Column:
    """Return the given user, defaulting to the current Spark user."""
    return F.current_user() if user is None else F.lit(user)
