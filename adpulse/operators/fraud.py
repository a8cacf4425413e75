"""Repeat filters, the daily offender rule and the blacklist feedback loop.

The feedback loop needs no recursion: a user is blocked once and for good, so
the batch at which a user is flagged is the first batch at which the running
count of some (day, ad) passes the threshold. That is a running sum over
per-batch counts, whose size is bounded by the number of batches a key spans,
however many clicks a hot user sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.counts import count_by, with_day
from adpulse.schema import CLICK_FIELDS, DEFAULT_THRESHOLD


def valid_clicks(clicks: DataFrame, max_repeats: int = 1, batch_col: str | None = "batch") -> DataFrame:
    """Keep clicks whose six fields occur at most ``max_repeats`` times in their batch.

    Every copy of a repeated click is dropped (this is not ``dropDuplicates``).
    With ``batch_col=None`` the test runs over the whole input, so a later
    repeat withdraws an earlier click.
    """
    keys = ([batch_col] if batch_col else []) + CLICK_FIELDS
    # One shuffle on the click's own fields; groups are single clicks and their copies.
    w = Window.partitionBy(*keys)
    return (
        clicks.withColumn("_n", F.count(F.lit(1)).over(w))
        .where(F.col("_n") <= max_repeats)
        .drop("_n")
    )


def single_click_changes(clicks: DataFrame, earlier: DataFrame) -> DataFrame:
    """(batch, six fields, change): how ``clicks`` change which clicks occur once in their batch.

    ``earlier`` holds clicks that arrived before and may belong to the same batches. A click
    that is the first of its kind counts +1; one that meets a single earlier copy takes that
    copy back with -1. The changes of all arrivals add up to ``valid_clicks`` of whole batches.
    """
    keys = ["batch"] + CLICK_FIELDS
    now = clicks.select(*keys, F.lit(1).alias("new"), F.lit(0).alias("old"))
    copies = now.union(earlier.select(*keys, F.lit(0), F.lit(1))).groupBy(*keys).agg(
        F.sum("new").alias("new"), F.sum("old").alias("old")
    )
    change = (F.col("new") + F.col("old") == 1).cast("long") - (F.col("old") == 1).cast("long")
    return copies.where("new > 0").select(*keys, change.alias("change")).where("change <> 0")


def repeated_clicks(clicks: DataFrame, batch_col: str = "batch") -> DataFrame:
    """(batch, six fields, copies) for clicks sent more than once within one batch."""
    return (
        count_by(clicks, [batch_col] + CLICK_FIELDS, "copies")
        .where(F.col("copies") > 1)
    )


def daily_offenders(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """(day, user_id, ad_id, click_count) with strictly more than ``threshold`` clicks."""
    counts = count_by(with_day(clicks), ["day", "user_id", "ad_id"])
    return counts.where(F.col("click_count") > threshold)


def offender_users(offenders: DataFrame) -> DataFrame:
    """Each offending user once."""
    return offenders.select("user_id").distinct()


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Anti equi-join on exact user_id text.

    The blacklist side is small next to the clicks; Spark broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    return clicks.join(blacklist.select("user_id"), "user_id", "left_anti").select(*clicks.columns)


def flag_users(
    clicks: DataFrame,
    seed: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    prior_counts: DataFrame | None = None,
    prior_flags: DataFrame | None = None,
) -> DataFrame:
    """(user_id, since_batch): the first batch at which a user passes the threshold.

    ``clicks`` carry ``batch``. Seed users are never flagged. A streaming job
    passes the per-(user, day, ad) counts of earlier triggers as
    ``prior_counts`` and users flagged earlier as ``prior_flags``.
    """
    # Counting first leaves the joins few rows of a user with very many clicks.
    per_batch = drop_blacklisted(count_by(with_day(clicks), ["user_id", "day", "ad_id", "batch"], "n"), seed)
    if prior_flags is not None:
        per_batch = drop_blacklisted(per_batch, prior_flags)
    if prior_counts is not None:
        carried = prior_counts.select(
            "user_id", "day", "ad_id", F.lit(None).cast("long").alias("batch"),
            F.col("click_count").cast("long").alias("n"),
        )
        per_batch = per_batch.unionByName(carried)
    # Nulls sort first, so carried counts come before every batch of this input.
    w = (
        Window.partitionBy("user_id", "day", "ad_id")
        .orderBy(F.col("batch").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = per_batch.withColumn("running", F.sum("n").over(w))
    return (
        running.where((F.col("running") > threshold) & F.col("batch").isNotNull())
        .groupBy("user_id")
        .agg(F.min("batch").alias("since_batch"))
    )


def reflag_users(clicks: DataFrame, flags: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Flags of users whose ``clicks`` (all of them up to their flag) are known, computed afresh.

    Clicks that turn up late can only move a flag to an earlier batch, so a user who has a
    flag keeps one.
    """
    known = flags.select("user_id", F.col("since_batch").alias("_old"))
    up_to_flag = clicks.join(known, "user_id", "left").where("_old is null or batch <= _old").drop("_old")
    return flag_users(up_to_flag, flags.select("user_id").limit(0), threshold)


def admit_clicks(clicks: DataFrame, seed: DataFrame, flags: DataFrame) -> DataFrame:
    """Clicks of unlisted users, and of flagged users up to their flag batch."""
    unlisted = drop_blacklisted(clicks, seed)
    joined = unlisted.join(flags.select("user_id", "since_batch"), "user_id", "left")
    return joined.where(
        F.col("since_batch").isNull() | (F.col("batch") <= F.col("since_batch"))
    ).select(*clicks.columns)


def dynamic_blacklist(
    clicks: DataFrame, seed: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """(admitted clicks, blacklist table) of one pass over batched clicks.

    The blacklist table holds seed users with ``since_batch = -1`` plus every
    flagged user with the batch it was flagged at.
    """
    flags = flag_users(clicks, seed, threshold)
    admitted = admit_clicks(clicks, seed, flags)
    table = seed.select("user_id", F.lit(-1).cast("long").alias("since_batch")).unionByName(flags)
    return admitted, table
