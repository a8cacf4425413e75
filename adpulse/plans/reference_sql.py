"""Reference SQL (DuckDB dialect) stating what each batch query returns.

Each constant is a complete statement over the input tables registered as
views under their own names. They are plain declarative statements of the
results, used by the tests to check the Spark plans row for row. Timestamps
are UTC; ``TAB`` is chr(9).
"""

from __future__ import annotations

# Distinct records, tagged with the first failing parse test (null = accepted).
_TAGGED = """
recs AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_time, record_key, value FROM click_lines
), split AS (
  SELECT *, string_split(value, chr(9)) AS p FROM recs
), tagged AS (
  SELECT *,
    CASE
      WHEN value IS NULL OR value = '' THEN 'empty'
      WHEN len(p) < 6 THEN 'too_few_fields'
      WHEN p[2] = '' OR p[3] = '' OR p[4] = '' OR p[5] = '' OR p[6] = '' THEN 'empty_field'
      WHEN NOT regexp_full_match(p[1], '[0-9]+')
        OR length(ltrim(p[1], '0')) > 15
        OR (length(ltrim(p[1], '0')) = 15 AND ltrim(p[1], '0') > '253402300799999') THEN 'bad_time'
    END AS reason
  FROM split
), clicks AS (
  SELECT topic, kafka_partition, kafka_offset, broker_time,
         make_timestamp(CAST(p[1] AS HUGEINT)::BIGINT * 1000) AS event_time,
         p[2] AS ip, p[3] AS user_id, p[4] AS ad_id, p[5] AS province, p[6] AS city,
         CAST(floor(epoch_us(broker_time) / 5000000) AS BIGINT) AS batch,
         CAST(make_timestamp(CAST(p[1] AS HUGEINT)::BIGINT * 1000) AS DATE) AS day
  FROM tagged WHERE reason IS NULL
)"""

PARSED_CLICKS = "WITH " + _TAGGED + """
SELECT topic, kafka_partition, kafka_offset, broker_time, event_time, ip, user_id, ad_id, province, city
FROM clicks"""

CLICK_REJECTS = "WITH " + _TAGGED + """
SELECT topic, kafka_partition, kafka_offset, broker_time, value, reason FROM tagged WHERE reason IS NOT NULL"""

DECODED_RECORDS = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, decode(record_key) AS key, value FROM click_lines"""

ENCODED_LINES = "WITH " + _TAGGED + """
SELECT topic, kafka_partition, kafka_offset,
       concat_ws(chr(9), CAST(epoch_ms(event_time) AS VARCHAR), ip, user_id, ad_id, province, city) AS line
FROM clicks"""

TIME_PARTS_UTC = "WITH " + _TAGGED + """
SELECT topic, kafka_partition, kafka_offset, event_time, day,
       CAST(hour(event_time) AS INTEGER) AS hour, CAST(minute(event_time) AS INTEGER) AS minute
FROM clicks"""

BLACKLIST_IDS = "SELECT user_id FROM blacklist_users"

USER_AD_DAILY_COUNTS = "WITH " + _TAGGED + """
SELECT day, user_id, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL"""

GEO_AD_DAILY_COUNTS = "WITH " + _TAGGED + """
SELECT day, ad_id, province, city, count(*) AS click_count FROM clicks GROUP BY ALL"""

PROVINCE_AD_DAILY_COUNTS = "WITH " + _TAGGED + """
SELECT day, ad_id, province, count(*) AS click_count FROM clicks GROUP BY ALL"""

RAW_GRAIN_GEO_COUNTS = "WITH " + _TAGGED + """
SELECT event_time, ad_id, province, city, count(*) AS click_count FROM clicks GROUP BY ALL"""

CLICKS_PER_BATCH = "WITH " + _TAGGED + """
SELECT batch, day, ip, user_id, ad_id, province, city, count(*) AS click_count FROM clicks GROUP BY ALL"""

TOP_ADS_PER_PROVINCE = "WITH " + _TAGGED + """
, c AS (SELECT day, province, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL)
SELECT day, province, ad_id, click_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY day, province ORDER BY click_count DESC, ad_id) AS rank FROM c
) WHERE rank <= 5"""

TOP_ADS_GLOBAL = "WITH " + _TAGGED + """
SELECT day, ad_id, province, count(*) AS click_count FROM clicks GROUP BY ALL
ORDER BY click_count DESC, day, province, ad_id LIMIT 5"""

MINUTE_TREND = "WITH " + _TAGGED + """
SELECT day, CAST(hour(event_time) AS INTEGER) AS hour, CAST(minute(event_time) AS INTEGER) AS minute,
       ad_id, count(*) AS click_count
FROM clicks GROUP BY ALL"""

TRAILING_TREND = "WITH " + _TAGGED + """
SELECT day, CAST(hour(event_time) AS INTEGER) AS hour, CAST(minute(event_time) AS INTEGER) AS minute,
       ad_id, count(*) AS click_count
FROM clicks
WHERE event_time >= TIMESTAMP '2026-03-04 11:30:00' AND event_time < TIMESTAMP '2026-03-04 12:00:00'
GROUP BY ALL"""

TREND_PEAK_MINUTES = "WITH " + _TAGGED + """
, t AS (
  SELECT day, CAST(hour(event_time) AS INTEGER) AS hour, CAST(minute(event_time) AS INTEGER) AS minute,
         ad_id, count(*) AS click_count
  FROM clicks GROUP BY ALL
)
SELECT day, ad_id, hour, minute, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day, ad_id ORDER BY click_count DESC, hour, minute) AS rn FROM t
) WHERE rn = 1"""

VALID_CLICKS_PER_BATCH = "WITH " + _TAGGED + """
SELECT topic, kafka_partition, kafka_offset, event_time, ip, user_id, ad_id, province, city, batch FROM (
  SELECT *, count(*) OVER (PARTITION BY batch, event_time, ip, user_id, ad_id, province, city) AS n FROM clicks
) WHERE n <= 1"""

VALID_CLICKS_ALL_TIME = "WITH " + _TAGGED + """
SELECT topic, kafka_partition, kafka_offset, event_time, ip, user_id, ad_id, province, city FROM (
  SELECT *, count(*) OVER (PARTITION BY event_time, ip, user_id, ad_id, province, city) AS n FROM clicks
) WHERE n <= 1"""

REPEATED_CLICKS_PER_BATCH = "WITH " + _TAGGED + """
SELECT batch, event_time, ip, user_id, ad_id, province, city, count(*) AS copies
FROM clicks GROUP BY ALL HAVING count(*) > 1"""

DAILY_OFFENDERS = "WITH " + _TAGGED + """
SELECT day, user_id, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL HAVING count(*) > 50"""

OFFENDER_USERS = "WITH " + _TAGGED + """
SELECT DISTINCT user_id FROM (SELECT day, user_id, ad_id FROM clicks GROUP BY ALL HAVING count(*) > 50)"""

DROP_BLACKLISTED = "WITH " + _TAGGED + """
SELECT topic, kafka_partition, kafka_offset, event_time, ip, user_id, ad_id, province, city
FROM clicks WHERE user_id NOT IN (SELECT user_id FROM blacklist_users)"""

# The feedback loop: a user is flagged at the first batch where the running count of some
# (day, ad) passes 50; later batches of that user are dropped. Seed users are never admitted.
_ADMITTED = _TAGGED + """
, unlisted AS (SELECT * FROM clicks WHERE user_id NOT IN (SELECT user_id FROM blacklist_users))
, per_batch AS (SELECT user_id, day, ad_id, batch, count(*) AS n FROM unlisted GROUP BY ALL)
, running AS (
  SELECT *, sum(n) OVER (PARTITION BY user_id, day, ad_id ORDER BY batch
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r FROM per_batch
)
, flagged AS (SELECT user_id, min(batch) AS since_batch FROM running WHERE r > 50 GROUP BY user_id)
, admitted AS (
  SELECT u.* FROM unlisted u LEFT JOIN flagged f USING (user_id)
  WHERE f.since_batch IS NULL OR u.batch <= f.since_batch
)
, bl_table AS (
  SELECT user_id, CAST(-1 AS BIGINT) AS since_batch FROM blacklist_users
  UNION ALL SELECT user_id, since_batch FROM flagged
)"""

ADMITTED_CLICKS = "WITH " + _ADMITTED + """
SELECT topic, kafka_partition, kafka_offset, event_time, ip, user_id, ad_id, province, city, batch FROM admitted"""

BLACKLIST_AFTER_RUN = "WITH " + _ADMITTED + """
SELECT user_id, since_batch FROM bl_table"""

AD_DAILY_CLICKS = "WITH " + _ADMITTED + """
SELECT day, ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users FROM admitted GROUP BY ALL"""

AD_TREND_PER_PROVINCE = "WITH " + _ADMITTED + """
SELECT day, CAST(hour(event_time) AS INTEGER) AS hour, CAST(minute(event_time) AS INTEGER) AS minute,
       province, ad_id, count(*) AS click_count
FROM admitted GROUP BY ALL"""

BLACKLIST_HITS = "WITH " + _ADMITTED + """
, blocked AS (
  SELECT * FROM clicks c
  WHERE NOT EXISTS (SELECT 1 FROM admitted a WHERE a.topic = c.topic
                    AND a.kafka_partition = c.kafka_partition AND a.kafka_offset = c.kafka_offset)
)
SELECT b.day, b.user_id,
       CASE WHEN s.user_id IS NOT NULL THEN 'seed' ELSE 'flagged' END AS source,
       CASE WHEN s.user_id IS NOT NULL THEN -1 ELSE f.since_batch END AS since_batch,
       count(*) AS blocked_clicks
FROM blocked b
LEFT JOIN blacklist_users s ON s.user_id = b.user_id
LEFT JOIN flagged f ON f.user_id = b.user_id
GROUP BY ALL"""

DAILY_RUN_SUMMARY = "WITH " + _ADMITTED + """
, valid AS (
  SELECT topic, kafka_partition, kafka_offset FROM (
    SELECT *, count(*) OVER (PARTITION BY batch, event_time, ip, user_id, ad_id, province, city) AS n
    FROM clicks) WHERE n <= 1
)
, raw AS (
  SELECT CAST(make_timestamp(epoch_us(broker_time)) AS DATE) AS arrival_day, count(*) AS rows_read
  FROM click_lines GROUP BY ALL
)
, per_rec AS (
  SELECT CAST(make_timestamp(epoch_us(t.broker_time)) AS DATE) AS arrival_day,
         count(*) AS records,
         count(*) FILTER (WHERE t.reason IS NOT NULL) AS rejected,
         count(*) FILTER (WHERE t.reason IS NULL) AS accepted,
         count(v.topic) AS valid,
         count(a.topic) AS admitted
  FROM tagged t
  LEFT JOIN valid v USING (topic, kafka_partition, kafka_offset)
  LEFT JOIN admitted a USING (topic, kafka_partition, kafka_offset)
  GROUP BY ALL
)
SELECT arrival_day, rows_read, records, rows_read - records AS redelivered, rejected, accepted,
       accepted - valid AS repeated, accepted - admitted AS blocked, admitted
FROM raw JOIN per_rec USING (arrival_day)"""

DAILY_AD_REACH = "WITH " + _TAGGED + """
SELECT day, ad_id, count(DISTINCT user_id) AS users, count(*) AS clicks FROM clicks GROUP BY ALL"""

USERS_PER_IP_DAILY = "WITH " + _TAGGED + """
SELECT day, ip, count(DISTINCT user_id) AS users, count(*) AS clicks FROM clicks GROUP BY ALL"""

HOURLY_PROVINCE_CLICKS = "WITH " + _TAGGED + """
SELECT day, CAST(hour(event_time) AS INTEGER) AS hour, province, count(*) AS clicks,
       count(DISTINCT user_id) AS users
FROM clicks GROUP BY ALL"""

CITY_SHARE_PER_AD = "WITH " + _TAGGED + """
, g AS (SELECT day, ad_id, province, city, count(*) AS click_count FROM clicks GROUP BY ALL)
SELECT *, click_count / sum(click_count) OVER (PARTITION BY day, ad_id) AS share FROM g"""

HOURLY_CLICK_ANOMALIES = "WITH " + _TAGGED + """
, h AS (SELECT day, CAST(hour(event_time) AS INTEGER) AS hour, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL)
, s AS (
  SELECT *, avg(clicks) OVER (PARTITION BY ad_id) AS mean, stddev_pop(clicks) OVER (PARTITION BY ad_id) AS sd,
         count(*) OVER (PARTITION BY ad_id) AS hours
  FROM h
)
SELECT day, hour, ad_id, clicks, mean, sd FROM s WHERE hours > 1 AND sd > 0 AND clicks > mean + 3 * sd"""

LATE_CLICK_REPORT = "WITH " + _TAGGED + """
, l AS (SELECT *, epoch_us(broker_time) - epoch_us(event_time) AS late FROM clicks)
SELECT CAST(make_timestamp(epoch_us(broker_time)) AS DATE) AS arrival_day, topic,
  CASE WHEN late < 0 THEN 'early'
       WHEN late < 5000000 THEN '0-5s'
       WHEN late < 60000000 THEN '5s-1m'
       WHEN late < 600000000 THEN '1m-10m'
       WHEN late < 3600000000 THEN '10m-1h'
       WHEN late < 86400000000 THEN '1h-1d'
       ELSE '1d+' END AS bucket,
  count(*) AS clicks
FROM l GROUP BY ALL"""

CLASSIFY_CHANGES = "WITH " + _TAGGED + """
, n AS (SELECT day, ad_id, province, city, count(*) AS click_count FROM clicks GROUP BY ALL)
, s AS (
  SELECT day, ad_id, province, city, sum(click_count) AS prev, true AS present
  FROM store_geo_totals GROUP BY ALL
)
SELECT n.day, n.ad_id, n.province, n.city, n.click_count,
       CASE WHEN s.present THEN 'update' ELSE 'insert' END AS action,
       CAST(s.prev AS BIGINT) AS previous_count
FROM n LEFT JOIN s ON s.day IS NOT DISTINCT FROM n.day AND s.ad_id IS NOT DISTINCT FROM n.ad_id
  AND s.province IS NOT DISTINCT FROM n.province AND s.city IS NOT DISTINCT FROM n.city"""

MERGE_GEO_TOTALS = "WITH " + _TAGGED + """
SELECT day, ad_id, province, city, CAST(sum(click_count) AS BIGINT) AS click_count FROM (
  SELECT day, ad_id, province, city, click_count FROM store_geo_totals
  UNION ALL SELECT day, ad_id, province, city, count(*) FROM clicks GROUP BY ALL
) GROUP BY ALL"""

MERGE_USER_CLICKS = "WITH " + _TAGGED + """
, valid AS (
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY batch, event_time, ip, user_id, ad_id, province, city) AS n
    FROM clicks) WHERE n <= 1
)
SELECT day, ip, user_id, ad_id, province, city, CAST(sum(click_count) AS BIGINT) AS click_count FROM (
  SELECT day, ip, user_id, ad_id, province, city, click_count FROM store_user_clicks
  UNION ALL SELECT day, ip, user_id, ad_id, province, city, count(*) FROM valid GROUP BY ALL
) GROUP BY ALL"""

APPEND_BLACKLIST = "WITH " + _TAGGED + """
, off AS (SELECT DISTINCT user_id FROM (SELECT day, user_id, ad_id FROM clicks GROUP BY ALL HAVING count(*) > 50))
SELECT user_id, false AS is_new, listed_at, reason FROM blacklist_users
UNION ALL
SELECT user_id, true, CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS VARCHAR) FROM off
WHERE user_id NOT IN (SELECT user_id FROM blacklist_users)"""

REPLACE_TOP_ADS = "WITH " + _TAGGED + """
, c AS (SELECT day, province, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL)
, ranked AS (
  SELECT day, province, ad_id, click_count, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY day, province ORDER BY click_count DESC, ad_id) AS rank FROM c
  ) WHERE rank <= 5
)
SELECT * FROM ranked
UNION ALL
SELECT day, province, ad_id, click_count, rank FROM store_top_ads s
WHERE NOT EXISTS (SELECT 1 FROM ranked r WHERE r.day IS NOT DISTINCT FROM s.day
                  AND r.province IS NOT DISTINCT FROM s.province)"""

UPSERT_AD_TREND = "WITH " + _TAGGED + """
, n AS (
  SELECT day, CAST(hour(event_time) AS INTEGER) AS hour, CAST(minute(event_time) AS INTEGER) AS minute,
         ad_id, count(*) AS c
  FROM clicks GROUP BY ALL
)
SELECT day, hour, minute, ad_id, CAST(coalesce(max(c), max(old)) AS BIGINT) AS click_count FROM (
  SELECT day, hour, minute, ad_id, NULL AS c, click_count AS old FROM store_ad_trend
  UNION ALL SELECT day, hour, minute, ad_id, c, NULL FROM n
) GROUP BY ALL"""

# The store tables after the feedback stream, from admitted clicks.
STREAM_BLACKLIST_TABLE = BLACKLIST_AFTER_RUN

STREAM_GEO_TOTALS_TABLE = "WITH " + _ADMITTED + """
SELECT day, ad_id, province, city, CAST(sum(click_count) AS BIGINT) AS click_count FROM (
  SELECT day, ad_id, province, city, click_count FROM store_geo_totals
  UNION ALL SELECT day, ad_id, province, city, count(*) FROM admitted GROUP BY ALL
) GROUP BY ALL"""

STREAM_USER_CLICKS_TABLE = "WITH " + _ADMITTED + """
, once AS (
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY batch, event_time, ip, user_id, ad_id, province, city) AS n
    FROM admitted) WHERE n <= 1
)
SELECT day, ip, user_id, ad_id, province, city, CAST(sum(click_count) AS BIGINT) AS click_count FROM (
  SELECT day, ip, user_id, ad_id, province, city, click_count FROM store_user_clicks
  UNION ALL SELECT day, ip, user_id, ad_id, province, city, count(*) FROM once GROUP BY ALL
) GROUP BY ALL"""

STREAM_TOP_ADS_TABLE = "WITH " + _ADMITTED + """
, c AS (SELECT day, province, ad_id, count(*) AS click_count FROM admitted GROUP BY ALL)
, ranked AS (
  SELECT day, province, ad_id, click_count, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY day, province ORDER BY click_count DESC, ad_id) AS rank FROM c
  ) WHERE rank <= 5
)
SELECT * FROM ranked
UNION ALL
SELECT day, province, ad_id, click_count, rank FROM store_top_ads s
WHERE NOT EXISTS (SELECT 1 FROM ranked r WHERE r.day IS NOT DISTINCT FROM s.day
                  AND r.province IS NOT DISTINCT FROM s.province)"""

STREAM_AD_TREND_TABLE = "WITH " + _ADMITTED + """
, n AS (
  SELECT day, CAST(hour(event_time) AS INTEGER) AS hour, CAST(minute(event_time) AS INTEGER) AS minute,
         ad_id, count(*) AS c
  FROM admitted GROUP BY ALL
)
SELECT day, hour, minute, ad_id, CAST(coalesce(max(c), max(old)) AS BIGINT) AS click_count FROM (
  SELECT day, hour, minute, ad_id, NULL AS c, click_count AS old FROM store_ad_trend
  UNION ALL SELECT day, hour, minute, ad_id, c, NULL FROM n
) GROUP BY ALL"""

# Sliding windows stated the plain way: every click in each of its 360 windows.
_SLIDING = """
, w AS (
  SELECT ad_id, unnest(range(
      CAST(floor(epoch_ms({ts}) / 5000) AS BIGINT) - 359,
      CAST(floor(epoch_ms({ts}) / 5000) AS BIGINT) + 1)) AS s
  FROM clicks
)
SELECT make_timestamp(s * 5000 * 1000) AS window_start,
       make_timestamp((s * 5000 + 1800000) * 1000) AS window_end,
       ad_id, count(*) AS click_count
FROM w GROUP BY ALL"""

SLIDING_AD_COUNTS = "WITH " + _TAGGED + _SLIDING.format(ts="event_time")

ARRIVAL_WINDOW_AD_COUNTS = "WITH " + _TAGGED + _SLIDING.format(ts="broker_time")

SLIDING_USER_BURSTS = "WITH " + _TAGGED + """
, w AS (
  SELECT user_id, ad_id, unnest(range(
      CAST(floor(epoch_ms(event_time) / 5000) AS BIGINT) - 359,
      CAST(floor(epoch_ms(event_time) / 5000) AS BIGINT) + 1)) AS s
  FROM clicks
)
, c AS (SELECT user_id, ad_id, s, count(*) AS n FROM w GROUP BY ALL)
SELECT user_id, ad_id, max(n) AS max_clicks,
       make_timestamp(arg_min(s, (-n, s)) * 5000 * 1000) AS first_window_start
FROM c GROUP BY ALL HAVING max(n) > 50"""

# The watermark of batch b is the latest event time of earlier batches minus ten minutes.
_WATERMARKED = _TAGGED + """
, bmax AS (SELECT batch, max(epoch_ms(event_time)) AS m FROM clicks GROUP BY batch)
, marks AS (
  SELECT batch, max(m) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS wm
  FROM bmax
)
, marked AS (
  SELECT c.*, m.wm,
         coalesce((CAST(floor(epoch_ms(c.event_time) / 60000) AS BIGINT) + 1) * 60000 <= m.wm, false) AS late
  FROM clicks c JOIN marks m USING (batch)
)"""

WATERMARKED_MINUTE_TREND = "WITH " + _WATERMARKED + """
SELECT day, CAST(hour(event_time) AS INTEGER) AS hour, CAST(minute(event_time) AS INTEGER) AS minute,
       ad_id, count(*) AS click_count
FROM marked WHERE NOT late GROUP BY ALL"""

LATE_CLICKS_DROPPED = "WITH " + _WATERMARKED + """
SELECT topic, kafka_partition, kafka_offset, event_time, ad_id, batch, make_timestamp(wm * 1000) AS watermark
FROM marked WHERE late"""

INGESTED_CLICKS = "WITH " + _TAGGED + """
SELECT topic, kafka_partition, kafka_offset, broker_time, event_time, ip, user_id, ad_id, province, city, day
FROM clicks"""

CURRENT_REVIEW_VERDICTS = """
SELECT user_id, day, verdict, review_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, day ORDER BY reviewed_at DESC, review_id DESC) AS rn
  FROM abuse_reviews WHERE verdict IS NOT NULL
) WHERE rn = 1"""

BLACKLIST_VS_REVIEWS = "WITH " + _ADMITTED + """
, v AS (
  SELECT user_id, day, verdict FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, day ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM abuse_reviews WHERE verdict IS NOT NULL
  ) WHERE rn = 1
)
SELECT day, verdict, user_id IN (SELECT user_id FROM bl_table) AS listed, count(*) AS pairs
FROM v GROUP BY ALL"""

REPLAYED_LINES = "WITH " + _TAGGED + """
SELECT broker_time,
       concat_ws(chr(9), CAST(epoch_ms(event_time) AS VARCHAR), ip, user_id, ad_id, province, city) AS line
FROM clicks"""

BLACKLIST_GROWTH = "WITH " + _ADMITTED + """
, per_day AS (
  SELECT CAST(make_timestamp(since_batch * 5 * 1000000) AS DATE) AS day, count(*) AS flagged
  FROM flagged GROUP BY ALL
)
SELECT day, flagged,
       CAST(sum(flagged) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            + (SELECT count(*) FROM blacklist_users) AS BIGINT) AS listed
FROM per_day"""

AD_AUDIENCE_OVERLAP = "WITH " + _ADMITTED + """
, a AS (SELECT DISTINCT user_id, ad_id FROM admitted)
, n AS (SELECT ad_id, count(*) AS users FROM a GROUP BY ad_id)
SELECT x.ad_id AS ad_a, y.ad_id AS ad_b, nx.users AS users_a, ny.users AS users_b, count(*) AS shared_users
FROM a x JOIN a y ON x.user_id = y.user_id AND x.ad_id < y.ad_id
JOIN n nx ON nx.ad_id = x.ad_id JOIN n ny ON ny.ad_id = y.ad_id
GROUP BY ALL"""

PLACE_DIMENSION = "WITH " + _TAGGED + """
, s AS (
  SELECT province, city, count(*) AS clicks,
         nfc_normalize(lower(regexp_replace(province, '^\\s+|\\s+$', '', 'g'))) AS p,
         nfc_normalize(lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g'))) AS c
  FROM clicks GROUP BY province, city
)
, provinces AS (
  SELECT p, province AS canonical_province FROM s GROUP BY p, province
  QUALIFY row_number() OVER (PARTITION BY p ORDER BY sum(clicks) DESC, province) = 1
)
, cities AS (
  SELECT p, c, city AS canonical_city FROM s GROUP BY p, c, city
  QUALIFY row_number() OVER (PARTITION BY p, c ORDER BY sum(clicks) DESC, city) = 1
)
SELECT province, city, canonical_province, canonical_city, clicks
FROM s JOIN provinces USING (p) JOIN cities USING (p, c)"""

CAMPAIGN_LEDGER = "WITH " + _ADMITTED + """
, valid AS (
  SELECT * FROM admitted
  QUALIFY count(*) OVER (PARTITION BY batch, event_time, ip, user_id, ad_id, province, city) = 1
)
, entries AS (
  SELECT CAST(broker_time AS DATE) AS posting_day, day, ad_id, 1 AS click, 0 AS credit FROM valid
  UNION ALL
  SELECT CAST(make_timestamp(since_batch * 5000000) AS DATE), day, ad_id, 0, 1 FROM valid JOIN flagged USING (user_id)
)
SELECT posting_day, day, ad_id, CAST(sum(click) AS BIGINT) AS clicks, CAST(sum(credit) AS BIGINT) AS credits
FROM entries GROUP BY ALL"""

REVIEWED_BLACKLIST = "WITH " + _ADMITTED + """
, v AS (
  SELECT * FROM abuse_reviews WHERE verdict IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY reviewed_at DESC, review_id DESC) = 1
)
, guilt AS (SELECT user_id, bool_or(verdict = 'fraud') AS guilty FROM v GROUP BY user_id)
, blocked AS (
  SELECT user_id, count(*) AS n
  FROM (SELECT topic, kafka_partition, kafka_offset, user_id FROM clicks
        EXCEPT ALL SELECT topic, kafka_partition, kafka_offset, user_id FROM admitted)
  GROUP BY user_id
)
, judged AS (
  SELECT coalesce(l.user_id, g.user_id) AS user_id,
         CASE WHEN l.user_id IS NULL THEN 'added' WHEN NOT g.guilty THEN 'cleared' ELSE 'kept' END AS status
  FROM bl_table l FULL JOIN guilt g ON l.user_id = g.user_id
  WHERE l.user_id IS NOT NULL OR g.guilty
)
SELECT user_id, status, CASE WHEN status = 'cleared' THEN coalesce(n, 0) ELSE 0 END AS restored_clicks
FROM judged LEFT JOIN blocked USING (user_id)"""

SPLIT_BATCH_CLICKS = "WITH " + _ADMITTED + """
SELECT a.topic, a.kafka_partition, a.kafka_offset, a.batch,
       CAST(epoch_us(c.broker_time) % 5000000 >= 2500000 AS INTEGER) AS half,
       count(*) OVER w AS copies, count(*) OVER w = 1 AS counted
FROM admitted a JOIN clicks c USING (topic, kafka_partition, kafka_offset)
WINDOW w AS (PARTITION BY a.batch, a.event_time, a.ip, a.user_id, a.ad_id, a.province, a.city)"""

#: The result tables of the feedback job, with the columns that each of them has.
_RESULT_TABLES = {
    "user_clicks": (STREAM_USER_CLICKS_TABLE, "day, ip, user_id, ad_id, province, city, click_count"),
    "geo_totals": (STREAM_GEO_TOTALS_TABLE, "day, ad_id, province, city, click_count"),
    "blacklist": (STREAM_BLACKLIST_TABLE, "user_id, since_batch"),
    "top_ads": (STREAM_TOP_ADS_TABLE, "day, province, ad_id, click_count, rank"),
    "ad_trend": (STREAM_AD_TREND_TABLE, "day, hour, minute, ad_id, click_count"),
}

RELATIONAL_RESULTS = """
SELECT table_name, day, hour, minute, ip, user_id, ad_id, province, city, click_count, rank, since_batch
FROM (""" + " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS table_name, {columns} FROM ({sql})" for name, (sql, columns) in _RESULT_TABLES.items()
) + ")"

PUBLISHED_REPORT = """
SELECT table_name, day, count(*) AS row_count, CAST(sum(click_count) AS BIGINT) AS click_count,
       (SELECT max(epoch_us(broker_time) // 5000000) FROM (""" + INGESTED_CLICKS + """)) AS last_batch
FROM (""" + RELATIONAL_RESULTS + """) GROUP BY table_name, day"""

# Unbroken ranges of the offsets of each topic partition, with the rows delivered again.
TOPIC_OFFSET_RANGES = """
WITH offsets AS (
    SELECT topic, kafka_partition, kafka_offset, count(*) AS n
    FROM click_lines GROUP BY ALL
), runs AS (
    SELECT *, kafka_offset - row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS run
    FROM offsets
)
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       CAST(sum(n - 1) AS BIGINT) AS redelivered
FROM runs GROUP BY topic, kafka_partition, run
"""

# The board stated the plain way: every admitted click in each of the 360 moments that count it.
TRENDING_ADS_BOARD = "WITH " + _ADMITTED + """
, last AS (SELECT max(batch) + 1 AS moment FROM clicks)
, counted AS (
  SELECT moment, ad_id, sum(n) AS n
  FROM (SELECT ad_id, n, unnest(range(batch + 1, batch + 361)) AS moment
        FROM (SELECT batch, ad_id, count(*) AS n FROM admitted GROUP BY ALL))
  WHERE moment <= (SELECT moment FROM last) GROUP BY ALL
)
, board AS (
  SELECT *, row_number() OVER (PARTITION BY moment ORDER BY n DESC, ad_id) AS rank
  FROM counted QUALIFY rank <= 5
)
, runs AS (SELECT *, moment - row_number() OVER (PARTITION BY ad_id ORDER BY moment) AS run FROM board)
SELECT ad_id, make_timestamptz(min(moment) * 5000000) AS entered_at,
       CASE WHEN max(moment) < (SELECT moment FROM last) THEN make_timestamptz((max(moment) + 1) * 5000000) END AS left_at,
       CAST(min(rank) AS INTEGER) AS best_rank, CAST(max(n) AS BIGINT) AS peak_clicks
FROM runs GROUP BY ad_id, run"""

# The whole feedback rule, once per daily limit.
THRESHOLD_BACKTEST = "WITH " + _ADMITTED + """
, limits AS (SELECT CAST(unnest(range(10, 201, 10)) AS INTEGER) AS threshold)
, f AS (SELECT threshold, user_id, min(batch) AS since_batch FROM running, limits WHERE r > threshold GROUP BY ALL)
, v AS (
  SELECT user_id, bool_or(verdict = 'fraud') AS guilty FROM (
    SELECT user_id, verdict FROM abuse_reviews WHERE verdict IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY reviewed_at DESC, review_id DESC) = 1
  ) GROUP BY user_id
)
SELECT threshold,
       (SELECT count(*) FROM f WHERE f.threshold = l.threshold) AS flagged_users,
       (SELECT count(*) FROM f JOIN clicks c USING (user_id)
        WHERE f.threshold = l.threshold AND c.batch > f.since_batch) AS blocked_clicks,
       (SELECT count(*) FROM f JOIN v USING (user_id) WHERE f.threshold = l.threshold AND guilty) AS fraud_users,
       (SELECT count(*) FROM f JOIN v USING (user_id) WHERE f.threshold = l.threshold AND NOT guilty) AS legit_users,
       (SELECT count(*) FROM v WHERE guilty AND user_id NOT IN (SELECT user_id FROM blacklist_users)
        AND user_id NOT IN (SELECT user_id FROM f WHERE f.threshold = l.threshold)) AS missed_users
FROM limits l"""

# The result tables from the records that arrived before a moment, and from all of them.
_TABLE_TOTALS = """
SELECT '{phase}' AS phase, table_name, day, count(*) AS row_count, CAST(sum(click_count) AS BIGINT) AS click_count
FROM (""" + RELATIONAL_RESULTS + """) GROUP BY table_name, day"""

RESTORED_REPORT = _TABLE_TOTALS.replace("{phase}", "restored").replace(
    "FROM click_lines", "FROM (SELECT * FROM click_lines WHERE broker_time < TIMESTAMPTZ '2026-03-04 00:00:00+00')"
) + " UNION ALL " + _TABLE_TOTALS.replace("{phase}", "resumed")
