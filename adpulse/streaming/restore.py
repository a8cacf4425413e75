"""Set the feedback job back to an earlier moment, and let it run on from there.

A restored job is a new store, filled with the clicks that the old one had admitted by then; this gives the
users flagged by then, their counts and all tables. It takes the place of the old one when its
tables are published, all at once. Resumed on the topic from its beginning, it knows which records it
holds by their offsets, and reads all others again.
"""

from __future__ import annotations

import datetime as dt
from copy import copy
from dataclasses import replace

from pyspark.sql import functions as F

from adpulse.schema import BATCH_SECONDS, CLICK_FIELDS, RECORD_KEY
from adpulse.streaming.board import TrendingBoard
from adpulse.streaming.offsets import SeenOffsets
from adpulse.streaming.pipeline import ClickJob


def restore_job(job: ClickJob, as_of: dt.datetime, root: str, reach: dt.timedelta | None = None) -> ClickJob:
    """The job as it was when only the records that arrived before ``as_of`` had been read.

    ``root`` is a new folder for its store. ``as_of`` has to be the start of a 5-second batch, and at most
    ``reach`` before the last one, if given. Start the result with a new checkpoint, on the topic from its
    beginning. The old job must have stopped; its store is left as it is, so the call can be repeated.
    """
    cut, rest = divmod(as_of.timestamp(), BATCH_SECONDS)
    if rest:
        raise ValueError(f"{as_of} is not the start of a {BATCH_SECONDS}-second batch")
    last = job.last_batch()
    if reach is not None and last is not None and (last - cut) * BATCH_SECONDS > reach.total_seconds():
        raise ValueError(f"{as_of} is more than {reach} before the last click")
    if job.jdbc is not None:
        raise ValueError("tables in a database are not restored; load them anew from the restored job")
    restored = copy(job)
    restored.layout = replace(job.layout, root=root)
    restored.first_epoch = 1  # epoch 0 holds what is restored
    if job.board is not None:
        restored.board = TrendingBoard(job.spark, f"{root}/board", job.board.window, job.board.top_n)
    if job.published is not None:
        restored.published = job.published.next_generation()
    arrived = F.timestamp_seconds(F.col("batch") * BATCH_SECONDS).alias("broker_time")
    clicks = job.admitted().where(F.col("batch") < int(cut)).select(*RECORD_KEY, arrived, *CLICK_FIELDS)
    # The old job admitted each record once, so none has to be looked up.
    restored.process(clicks, 0)
    SeenOffsets(job.spark, restored.layout.out("offsets")).process(clicks.select(*RECORD_KEY), 0)
    if restored.published is not None:
        restored.published.publish(restored, 0)  # if there was no click yet, only the stored history is left
    return restored
