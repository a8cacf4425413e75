"""Column names, schemas and the constants the click jobs share."""

from __future__ import annotations

from pyspark.sql import types as T

# Topics the click producer writes to: live traffic and late re-sends.
LIVE_TOPIC = "clk-events.live"
BACKFILL_TOPIC = "clk-events.backfill"
CLICK_TOPICS = (LIVE_TOPIC, BACKFILL_TOPIC)

# One topic record is named by these three columns; equal rows are redeliveries.
RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

# The six fields of a wire line, in order.
CLICK_FIELDS = ["event_time", "ip", "user_id", "ad_id", "province", "city"]
TEXT_FIELDS = CLICK_FIELDS[1:]

# Largest accepted event time: 9999-12-31 23:59:59.999 UTC in epoch milliseconds.
MAX_EVENT_MS = 253402300799999

# Length of a logical micro-batch of the click jobs; batches are cut by arrival time.
BATCH_SECONDS = 5

# Defaults of the click jobs: daily offender limit, ranking length, trend window and slide.
DEFAULT_THRESHOLD = 50
DEFAULT_TOP_N = 5
TREND_WINDOW = "30 minutes"
TREND_SLIDE = "5 seconds"

# Raw records as they arrive from the topics (or a file replay of them).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("kafka_partition", T.IntegerType(), False),
        T.StructField("kafka_offset", T.LongType(), False),
        T.StructField("broker_time", T.TimestampType(), False),
        T.StructField("record_key", T.BinaryType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Keys of the result tables in the store.
USER_CLICKS_KEY = ["day", "ip", "user_id", "ad_id", "province", "city"]
GEO_TOTALS_KEY = ["day", "ad_id", "province", "city"]
TOP_ADS_GROUP = ["day", "province"]
TREND_KEY = ["day", "hour", "minute", "ad_id"]

STORE_SCHEMAS = {
    "user_clicks": "day DATE, ip STRING, user_id STRING, ad_id STRING, province STRING, "
    "city STRING, click_count BIGINT",
    "geo_totals": "day DATE, ad_id STRING, province STRING, city STRING, click_count BIGINT",
    "top_ads": "day DATE, province STRING, ad_id STRING, click_count BIGINT, rank INT",
    "ad_trend": "day DATE, hour INT, minute INT, ad_id STRING, click_count BIGINT",
    "blacklist": "user_id STRING, since_batch BIGINT",
}
