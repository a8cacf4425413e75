"""The blacklist store: users whose clicks are never admitted."""

from __future__ import annotations

from pyspark.sql import DataFrame


def read_blacklist(blacklist: DataFrame) -> DataFrame:
    """Blocked user IDs exactly as stored: 'x ' and 'x' are different users."""
    return blacklist.select("user_id")
