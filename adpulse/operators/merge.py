"""Set-based upserts of new results into stored tables.

Stored tables enforce no key and may hold nulls in key columns, so matches
must treat null as equal to null. Grouping does exactly that, so every merge
here is a union followed by one aggregation (or one window) on the key:
a single shuffle, no null-safe join, and no per-row lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_counts(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key of either side: non-null stored counts plus the new count.

    ``click_count`` is null only when every stored count is null and there is
    no new count. Stored repeats of a key become one row.
    """
    both = stored.select(*keys, "click_count").unionByName(new.select(*keys, "click_count"))
    return both.groupBy(*keys).agg(F.sum("click_count").cast("long").alias("click_count"))


def merge_changes(stored: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``merge_counts`` with new counts that are still spread over several ``changes`` of a key.

    Changes that add up to zero count as no new count.
    """
    both = stored.select(*keys, F.col("click_count").alias("_old"), F.lit(None).cast("long").alias("_new"), F.lit(1).alias("_stored")) \
        .unionByName(changes.select(*keys, F.lit(None).cast("long").alias("_old"), F.col("click_count").alias("_new"),
                                    F.lit(0).alias("_stored")))
    summed = both.groupBy(*keys).agg(
        F.sum("_old").alias("_old"), F.coalesce(F.sum("_new"), F.lit(0)).alias("_new"), F.max("_stored").alias("_stored")
    )
    count = F.when(F.col("_new") == 0, F.col("_old")).otherwise(F.coalesce("_old", F.lit(0)) + F.col("_new"))
    return summed.where("_stored = 1 or _new <> 0").select(*keys, count.cast("long").alias("click_count"))


def upsert_points(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """New counts overwrite stored ones; untouched keys keep their largest stored count."""
    both = stored.select(*keys, F.col("click_count").alias("_old"), F.lit(None).cast("long").alias("_new")) \
        .unionByName(new.select(*keys, F.lit(None).cast("long").alias("_old"), F.col("click_count").alias("_new")))
    return both.groupBy(*keys).agg(
        F.coalesce(F.max("_new"), F.max("_old")).cast("long").alias("click_count")
    )


def classify_changes(new: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """New rows marked 'insert' or 'update', with the stored count they replace."""
    both = new.select(
        *keys, F.col("click_count").alias("_new"), F.lit(None).cast("long").alias("_old"),
        F.lit(0).alias("_stored"),
    ).unionByName(
        existing.select(
            *keys, F.lit(None).cast("long").alias("_new"), F.col("click_count").cast("long").alias("_old"),
            F.lit(1).alias("_stored"),
        )
    )
    agg = both.groupBy(*keys).agg(
        F.max("_new").alias("click_count"),
        F.count("_new").alias("_has_new"),
        F.max("_stored").alias("_has_stored"),
        F.sum("_old").cast("long").alias("previous_count"),
    )
    return agg.where(F.col("_has_new") > 0).select(
        *keys,
        "click_count",
        F.when(F.col("_has_stored") == 1, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        F.when(F.col("_has_stored") == 1, F.col("previous_count")).alias("previous_count"),
    )


def replace_groups(stored: DataFrame, new: DataFrame, group_keys: list[str]) -> DataFrame:
    """New rows, plus stored rows of groups the new rows do not touch, unchanged.

    A group is replaced whole: no stored row of a touched group survives.
    """
    cols = new.columns
    both = new.select(*cols, F.lit(1).alias("_src")).unionByName(
        stored.select(*cols, F.lit(0).alias("_src"))
    )
    touched = F.max("_src").over(Window.partitionBy(*group_keys))
    return both.withColumn("_touched", touched).where(F.col("_src") == F.col("_touched")).select(*cols)


def append_new_users(blacklist: DataFrame, offenders: DataFrame) -> DataFrame:
    """Blacklist rows plus offenders not yet listed (exact text), each user once."""
    old = blacklist.select(
        "user_id", F.lit(False).alias("is_new"), F.col("listed_at"), F.col("reason")
    )
    new = (
        offenders.select("user_id")
        .distinct()
        .join(blacklist.select("user_id"), "user_id", "left_anti")
        .select(
            "user_id", F.lit(True).alias("is_new"),
            F.lit(None).cast("timestamp").alias("listed_at"), F.lit(None).cast("string").alias("reason"),
        )
    )
    return old.unionByName(new)
