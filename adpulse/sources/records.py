"""Topic records: decoding, parsing into clicks, rejects, and encoding back.

A record is named by (topic, kafka_partition, kafka_offset). The topic can
deliver a record twice; such copies are equal rows and count once. Parsing
happens before the de-duplication shuffle so that only the narrow parsed
columns (and the raw value of rejected records) cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.lines import REJECT_REASONS, encode_line, parse_value, reject_reason, split_fields
from adpulse.schema import CLICK_FIELDS, RECORD_KEY

CLICK_COLUMNS = RECORD_KEY + ["broker_time"] + CLICK_FIELDS


def decode_records(records: DataFrame) -> DataFrame:
    """One row per distinct record with its key and value as text.

    The key bytes are read as UTF-8; a null key or value stays null. Nothing
    is parsed, trimmed or dropped.
    """
    return records.select(
        *RECORD_KEY,
        F.col("record_key").cast("string").alias("key"),
        F.col("value"),
    ).distinct()


def tag_records(records: DataFrame) -> DataFrame:
    """Per input row: key, broker time, reject reason and parsed fields.

    Rejected rows keep their raw value; accepted rows drop it, so it never
    travels through a shuffle. Stateless, so it runs unchanged on a stream.
    """
    split = records.select(
        *RECORD_KEY, "broker_time", "value", split_fields(F.col("value")).alias("_parts")
    )
    tagged = split.select(
        *RECORD_KEY,
        "broker_time",
        "value",
        "_parts",
        reject_reason(F.col("value"), F.col("_parts")).alias("reason"),
    )
    accepted = F.col("reason").isNull()
    fields = parse_value(F.col("value"), F.col("_parts"))
    # The reason and the parsed fields come out of a generator: predicates on them (such as
    # the test for accepted lines, or the not-null filters a join infers) are not pushed below
    # it, so every line is split and parsed exactly once, after any spreading of the input.
    parsed = F.struct(
        "reason",
        *[F.when(accepted, f).alias(name) for f, name in zip(fields, CLICK_FIELDS)],
        F.when(~accepted, F.col("value")).alias("value"),
    )
    return tagged.select(*RECORD_KEY, "broker_time", F.inline(F.array(parsed)))


def parse_records(records: DataFrame) -> DataFrame:
    """One row per distinct record, tagged, with ``copies`` = rows delivered.

    Parsing runs in the scan stage, so only the narrow parsed columns (and the
    raw value of rejected records) cross the de-duplication shuffle. Copies
    of a record are equal rows, so grouping on every column is an exact
    de-duplication with map-side combine.
    """
    tagged = tag_records(records)
    # The reason travels as an aggregate (copies agree on it), so a later filter on it
    # stays above the de-duplication instead of being pushed into the scan, and
    # each line is parsed once. A numeric code keeps the aggregation hash-based.
    reasons = F.array(*[F.lit(r) for r in REJECT_REASONS])
    code = F.coalesce(F.array_position(reasons, F.col("reason")), F.lit(0))
    others = [c for c in tagged.columns if c != "reason"]
    grouped = tagged.groupBy(*others).agg(F.max(code).alias("_code"), F.count(F.lit(1)).alias("copies"))
    reason = F.when(F.col("_code") > 0, F.element_at(reasons, F.col("_code").cast("int")))
    return grouped.select(*RECORD_KEY, "broker_time", reason.alias("reason"), *others[4:], "copies")


def spread_input(records: DataFrame) -> DataFrame:
    """Spread a batch input that arrives in fewer splits than the cluster has cores.

    An unsplittable file (one large row group, a gzip file) is scanned by a
    single task, and parsing would run there. Only in that case the raw
    records are dealt round-robin to every core first; inputs with enough
    splits are left alone and parse in their scan tasks.
    """
    if records.isStreaming:
        return records
    try:
        cores = records.sparkSession.sparkContext.defaultParallelism
        splits = records.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return records
    return records if splits >= cores else records.repartition(cores)


def parse_clicks(records: DataFrame) -> DataFrame:
    """Accepted records as typed clicks: key, broker_time and the six fields."""
    return parse_records(records).where(F.col("reason").isNull()).select(*CLICK_COLUMNS)


def click_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be parsed, with the value kept and the first failing test."""
    return (
        parse_records(records)
        .where(F.col("reason").isNotNull())
        .select(*RECORD_KEY, "broker_time", "value", "reason")
    )


def encode_clicks(clicks: DataFrame) -> DataFrame:
    """Wire lines of parsed clicks, for publishing to a topic or a text folder."""
    return clicks.select(*RECORD_KEY, encode_line("event_time").alias("line"))
