"""adpulse: ad-click analytics on Spark DataFrames and Structured Streaming.

The library parses raw click-topic records, filters repeated clicks, keeps a
blacklist of abusive users that feeds back into the stream, maintains running
totals per user, ad and location, ranks the top ads per day and province, and
tracks per-minute click trends, writing results to Parquet or JDBC stores in a
way that is safe to replay.

Sub-packages:
    sources    readers and writers: topic records, the blacklist, result stores, JDBC
    functions  column expressions: line parsing and encoding, calendar parts, batches
    operators  DataFrame -> DataFrame building blocks (counts, ranking, trends, fraud)
    plans      whole queries over a folder of input tables, and the batch backfill
    streaming  Structured Streaming jobs: ingest, running state, the feedback pipeline
"""

__version__ = "0.1.0"
