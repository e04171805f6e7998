"""Reference SQL (DuckDB dialect) stating what each report returns.

These are independent statements of the same rules over the stored tables
(``sensor_feed``, ``topic_feed``, ``sensor_sources``, ``presence_labels``
registered as views), used by the tests to cross-check the Spark jobs on
small tables.  They are written for clarity, not speed, and are never part
of a job.  Reports whose payloads need Python's exact digits for huge
doubles (the message encoders) have no entry: SQL ``printf`` cannot state them.
"""

from __future__ import annotations

from telemetra.functions.text import (DECIMAL_PATTERN, INTEGER_PATTERN, OTHER_DIGITS_FROM, OTHER_DIGITS_TO,
                                      SPECIAL_PATTERN, WHITESPACE)
from telemetra.functions.timecols import MAX_EPOCH_MS, MIN_EPOCH_MS


def _re2(pattern: str) -> str:
    return pattern.removeprefix("(?i)").removeprefix("^").removesuffix("$")


def _number(col: str) -> str:
    plain = f"replace(translate({col}, '{OTHER_DIGITS_FROM}', '{OTHER_DIGITS_TO}'), '_', '')"
    return (f"CASE WHEN regexp_full_match(lower({col}), '{_re2(SPECIAL_PATTERN)}') THEN "
            f"(CASE WHEN ends_with(lower({col}), 'nan') THEN 'nan'::DOUBLE "
            f"WHEN starts_with({col}, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) "
            f"WHEN regexp_full_match({col}, '{_re2(DECIMAL_PATTERN)}') THEN "
            f"coalesce(try_cast({plain} AS DOUBLE), CASE WHEN starts_with({col}, '-') THEN '-inf'::DOUBLE "
            f"ELSE 'inf'::DOUBLE END) END")


def _integer(col: str) -> str:
    plain = f"replace(translate({col}, '{OTHER_DIGITS_FROM}', '{OTHER_DIGITS_TO}'), '_', '')"
    return f"CASE WHEN regexp_full_match({col}, '{_re2(INTEGER_PATTERN)}') THEN try_cast({plain} AS BIGINT) END"


def _strip(col: str) -> str:
    return f"trim({col}, '{WHITESPACE}')"


# Every record of the multiplexed topic with its validation outcome and, when
# accepted, its typed reading and series dimensions.
CLASSIFIED_CTE = f"""
lines AS (
  SELECT topic AS record_topic, partition, "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
         value AS raw, try(decode(value)) AS line
  FROM sensor_feed WHERE topic = 'allsensors'
),
split_lines AS (SELECT *, string_split({_strip('line')}, ',') AS parts FROM lines),
fields AS (
  SELECT *, len(parts) AS n_fields, {_strip('parts[1]')} AS f_topic, {_strip('parts[2]')} AS f_ts,
         {_strip('parts[3]')} AS f_value
  FROM split_lines
),
parsed AS (SELECT *, {_integer('f_ts')} AS p_ts, {_number('f_value')} AS p_value,
                  string_split(f_topic, '-') AS segs FROM fields),
classified AS (
  SELECT *,
    CASE WHEN line IS NULL THEN 'bad_encoding'
         WHEN n_fields <> 3 THEN 'bad_field_count'
         WHEN contains(f_topic, '-analytics-') THEN 'analytics_feedback'
         WHEN NOT starts_with(f_topic, 'sensors-') THEN 'bad_prefix'
         WHEN len(segs) < 4 THEN 'short_topic'
         WHEN p_ts IS NULL OR p_ts < {MIN_EPOCH_MS} OR p_ts > {MAX_EPOCH_MS} THEN 'bad_timestamp'
         WHEN p_value IS NULL THEN 'bad_value'
         ELSE 'accepted' END AS outcome
  FROM parsed
),
readings AS (
  SELECT partition, "offset", "timestamp", f_topic AS topic, p_ts AS ts_ms, p_value AS value,
         segs[2] AS source_id, upper(segs[3]) AS sensor, lower(array_to_string(segs[4:], '_')) AS data_type
  FROM classified WHERE outcome = 'accepted'
)"""

# The same, over records landed once (duplicates of topic, partition, offset removed).
DEDUPED_READINGS_CTE = CLASSIFIED_CTE.replace(
    "FROM sensor_feed WHERE topic = 'allsensors'",
    "FROM (SELECT DISTINCT ON (topic, partition, \"offset\") * FROM sensor_feed) WHERE topic = 'allsensors'")


def _ts(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


def _max(col: str) -> str:
    return f"coalesce(max({col}) FILTER (WHERE NOT isnan({col})), max({col}))"


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


PARSE_READINGS_SQL = _with(CLASSIFIED_CTE, """
SELECT partition, "offset", topic, ts_ms, value FROM readings""")

READ_MULTIPLEXED_SQL = _with(CLASSIFIED_CTE, """
SELECT partition, "offset", "timestamp", line FROM lines""")

CLASSIFY_LINES_SQL = _with(CLASSIFIED_CTE, """
SELECT partition, "offset", line, outcome,
       CASE WHEN outcome = 'accepted' THEN segs[2] END AS source_id,
       CASE WHEN outcome = 'accepted' THEN upper(segs[3]) END AS sensor,
       CASE WHEN outcome = 'accepted' THEN lower(array_to_string(segs[4:], '_')) END AS data_type
FROM classified""")

REJECTED_RECORDS_SQL = _with(CLASSIFIED_CTE, """
SELECT partition, "offset", "timestamp", raw, outcome AS reason FROM classified WHERE outcome <> 'accepted'""")

REJECTION_SUMMARY_SQL = _with(CLASSIFIED_CTE, """
, per_hour AS (SELECT date_trunc('hour', "timestamp") AS hour, outcome FROM classified)
SELECT hour, outcome AS reason, count(*) AS n,
       count(*) / any_value(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY hour) AS total FROM per_hour)
WHERE outcome <> 'accepted' GROUP BY hour, outcome""")

TOPIC_DIMENSIONS_SQL = _with(CLASSIFIED_CTE, """
SELECT topic, any_value(source_id) AS source_id, any_value(sensor) AS sensor, any_value(data_type) AS data_type,
       count(*) AS n, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM readings GROUP BY topic""")

DEDUPE_FEED_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset",
       make_timestamp(epoch_us("timestamp")) AS "timestamp", "timestampType"
FROM sensor_feed"""

REDELIVERED_LINES_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM sensor_feed)
SELECT try(decode(value)) AS line, count(*) AS copies, make_timestamp(epoch_us(min("timestamp"))) AS first_seen,
       make_timestamp(epoch_us(max("timestamp"))) AS last_seen
FROM d WHERE try(decode(value)) IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM sensor_feed),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM o)
SELECT topic, partition, prev + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - prev - 1 AS missing
FROM p WHERE "offset" > prev + 1"""

ARRIVAL_RATE_SQL = _with(CLASSIFIED_CTE, """
SELECT date_trunc('minute', "timestamp") AS minute, count(*) AS records,
       count(DISTINCT (record_topic, partition, "offset")) AS distinct_records,
       count(*) FILTER (WHERE outcome = 'accepted') AS accepted,
       count(*) FILTER (WHERE outcome <> 'accepted') AS rejected
FROM classified GROUP BY 1""")

_SLIDING = """
, expanded AS (
  SELECT *, (floor(ts_ms / 30000)::BIGINT - k) * 30000 AS start_ms
  FROM readings, range(10) AS r(k)
)"""

SLIDING_STATS_SQL = _with(CLASSIFIED_CTE, _SLIDING + f"""
SELECT topic, {_ts('start_ms')} AS window_start, {_ts('start_ms + 300000')} AS window_end,
       min(value) AS min, {_max('value')} AS max, avg(value) AS avg
FROM expanded GROUP BY topic, start_ms""")

SLIDING_STATS_LONG_SQL = _with(CLASSIFIED_CTE, _SLIDING + f"""
, s AS (SELECT topic, start_ms, min(value) AS mn, {_max('value')} AS mx, avg(value) AS av
        FROM expanded GROUP BY topic, start_ms)
SELECT topic, {_ts('start_ms')} AS window_start, {_ts('start_ms + 300000')} AS window_end, stat, value
FROM s, LATERAL (VALUES ('min', mn), ('max', mx), ('avg', av)) AS t(stat, value)""")

SLIDING_STATS_BY_SERIES_SQL = _with(CLASSIFIED_CTE, _SLIDING + f"""
SELECT source_id, sensor, data_type, {_ts('start_ms')} AS window_start, {_ts('start_ms + 300000')} AS window_end,
       count(*) AS n, min(value) AS min, {_max('value')} AS max, avg(value) AS avg
FROM expanded GROUP BY source_id, sensor, data_type, start_ms""")

SLIDING_STATS_STREAM_SQL = _with(CLASSIFIED_CTE, _SLIDING + f"""
SELECT topic, {_ts('start_ms')} AS window_start, {_ts('start_ms + 300000')} AS window_end,
       min(value) AS min, {_max('value')} AS max, avg(value) AS avg
FROM expanded GROUP BY topic, start_ms
HAVING start_ms + 300000 <= (SELECT max(ts_ms) - 5000 FROM readings)""")

DOWNSAMPLE_MINUTE_SQL = _with(CLASSIFIED_CTE, f"""
SELECT topic, {_ts('floor(ts_ms / 60000)::BIGINT * 60000')} AS bucket_start, count(*) AS n,
       min(value) AS min, {_max('value')} AS max, avg(value) AS avg
FROM readings GROUP BY topic, floor(ts_ms / 60000)::BIGINT""")

DOWNSAMPLE_STREAM_SQL = _with(CLASSIFIED_CTE, f"""
SELECT topic, {_ts('floor(ts_ms / 60000)::BIGINT * 60000')} AS bucket_start, count(*) AS n,
       min(value) AS min, {_max('value')} AS max, avg(value) AS avg
FROM readings GROUP BY topic, floor(ts_ms / 60000)::BIGINT
HAVING floor(ts_ms / 60000)::BIGINT * 60000 + 60000 <= (SELECT max(ts_ms) - 5000 FROM readings)""")

DOWNSAMPLE_HISTORY_MERGE_SQL = _with(DEDUPED_READINGS_CTE, f"""
SELECT topic, {_ts('floor(ts_ms / 60000)::BIGINT * 60000')} AS bucket_start, count(*) AS n,
       min(value) AS min, {_max('value')} AS max, avg(value) AS avg
FROM readings GROUP BY topic, floor(ts_ms / 60000)::BIGINT""")

DOWNSAMPLE_HOUR_SQL = _with(CLASSIFIED_CTE, f"""
SELECT source_id, sensor, data_type, {_ts('floor(ts_ms / 3600000)::BIGINT * 3600000')} AS hour, count(*) AS n,
       count(*) FILTER (WHERE isnan(value)) AS n_nan,
       min(value) FILTER (WHERE NOT isnan(value)) AS min, max(value) FILTER (WHERE NOT isnan(value)) AS max,
       avg(value) FILTER (WHERE NOT isnan(value)) AS avg
FROM readings GROUP BY source_id, sensor, data_type, floor(ts_ms / 3600000)::BIGINT""")

_FINITE = "isfinite(value)"

DAILY_SUMMARY_SQL = _with(CLASSIFIED_CTE, f"""
SELECT source_id, sensor, data_type, (DATE '1970-01-01' + floor(ts_ms / 86400000)::INTEGER) AS day,
       count(*) AS n, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       min(value) FILTER (WHERE {_FINITE}) AS min, max(value) FILTER (WHERE {_FINITE}) AS max,
       avg(value) FILTER (WHERE {_FINITE}) AS avg
FROM readings GROUP BY source_id, sensor, data_type, floor(ts_ms / 86400000)::INTEGER""")

HOURLY_PROFILE_SQL = _with(CLASSIFIED_CTE, f"""
SELECT sensor, data_type, (((floor(ts_ms / 3600000)::BIGINT % 24) + 24) % 24)::INTEGER AS hour_of_day,
       count(*) AS n, avg(value) AS avg, count(DISTINCT source_id) AS sources
FROM readings WHERE {_FINITE} GROUP BY 1, 2, 3""")

ALIGNED_READINGS_SQL = _with(CLASSIFIED_CTE, f"""
SELECT source_id, {_ts('floor(ts_ms / 30000)::BIGINT * 30000')} AS bucket_start,
  avg(value) FILTER (WHERE sensor = 'SCD41' AND data_type = 'co2') AS co2,
  avg(value) FILTER (WHERE sensor = 'SCD41' AND data_type = 'temperature') AS temperature,
  avg(value) FILTER (WHERE sensor = 'SCD41' AND data_type = 'humidity') AS humidity,
  avg(value) FILTER (WHERE sensor = 'DPS310' AND data_type = 'air_pressure') AS air_pressure,
  avg(value) FILTER (WHERE sensor = 'BH1750' AND data_type = 'illumination') AS illumination
FROM readings
WHERE (sensor, data_type) IN (('SCD41', 'co2'), ('SCD41', 'temperature'), ('SCD41', 'humidity'),
                              ('DPS310', 'air_pressure'), ('BH1750', 'illumination'))
GROUP BY source_id, floor(ts_ms / 30000)::BIGINT""")

COMPARE_METHODS_SQL = _with(CLASSIFIED_CTE, _SLIDING + f"""
, w AS (SELECT topic, start_ms + 300000 AS end_ms, min(value) AS window_min, {_max('value')} AS window_max,
               avg(value) AS window_avg FROM expanded GROUP BY topic, start_ms),
b AS (SELECT topic, floor(ts_ms / 30000)::BIGINT * 30000 + 30000 AS end_ms,
             arg_max(value, (ts_ms, partition, "offset")) AS last_value, avg(value) AS bucket_avg
      FROM readings GROUP BY 1, 2)
SELECT b.topic, {_ts('b.end_ms')} AS bucket_end, last_value, bucket_avg, window_min, window_max, window_avg
FROM b LEFT JOIN w USING (topic, end_ms)""")

LATEST_READINGS_SQL = _with(CLASSIFIED_CTE, """
SELECT topic, arg_max(ts_ms, (ts_ms, "timestamp", partition, "offset")) AS ts_ms,
       arg_max(value, (ts_ms, "timestamp", partition, "offset")) AS value,
       arg_max(partition, (ts_ms, "timestamp", partition, "offset")) AS partition,
       arg_max("offset", (ts_ms, "timestamp", partition, "offset")) AS "offset"
FROM readings GROUP BY topic""")

READING_GAPS_SQL = _with(CLASSIFIED_CTE, """
, t AS (SELECT DISTINCT topic, ts_ms FROM readings),
p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY topic ORDER BY ts_ms) AS prev FROM t)
SELECT topic, prev AS gap_start_ms, ts_ms AS gap_end_ms, ts_ms - prev AS gap_ms FROM p WHERE ts_ms - prev > 60000""")

SERIES_CADENCE_SQL = _with(CLASSIFIED_CTE, """
, t AS (SELECT DISTINCT topic, ts_ms FROM readings),
p AS (SELECT topic, ts_ms - lag(ts_ms) OVER (PARTITION BY topic ORDER BY ts_ms) AS d FROM t)
SELECT topic, count(d) AS intervals, median(d)::DOUBLE AS median_ms, max(d) AS max_ms
FROM p WHERE d IS NOT NULL GROUP BY topic""")

LATE_READINGS_SQL = _with(DEDUPED_READINGS_CTE, """
, m AS (SELECT *, max(ts_ms) OVER (ORDER BY "timestamp", partition, "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM readings)
SELECT partition, "offset", topic, ts_ms, seen - 5000 AS watermark_ms, seen - 5000 - ts_ms AS lateness_ms
FROM m WHERE ts_ms < seen - 5000""")

TOP_SERIES_BY_DAY_SQL = _with(CLASSIFIED_CTE, """
, c AS (SELECT (DATE '1970-01-01' + floor(ts_ms / 86400000)::INTEGER) AS day, topic, count(*) AS readings
        FROM readings GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY readings DESC, encode(topic)) AS rank,
             readings / sum(readings) OVER (PARTITION BY day) AS share FROM c)
SELECT day, rank::INTEGER AS rank, topic, readings, share FROM r WHERE rank <= 10""")

SOURCE_COMPLETENESS_SQL = _with(DEDUPED_READINGS_CTE, """
SELECT source_id, (DATE '1970-01-01' + floor(ts_ms / 86400000)::INTEGER) AS day, count(DISTINCT topic) AS series,
       count(*) AS readings, count(DISTINCT topic) * 5760 AS expected,
       count(*) / (count(DISTINCT topic) * 5760) AS completeness
FROM readings GROUP BY 1, 2""")

_DELAY = "(floor(epoch_us(\"timestamp\") / 1000)::BIGINT - ts_ms)"

INGEST_DELAY_STATS_SQL = _with(DEDUPED_READINGS_CTE, f"""
SELECT source_id, count(*) AS n, max({_DELAY}) AS max_delay_ms,
       count(*) FILTER (WHERE {_DELAY} > 5000) AS over_5s, count(*) FILTER (WHERE {_DELAY} > 3600000) AS over_1h,
       count(*) FILTER (WHERE {_DELAY} < 0) AS ahead
FROM readings GROUP BY source_id""")

ENRICH_READINGS_SQL = _with(CLASSIFIED_CTE, """
SELECT r.partition, r."offset", r.topic, r.source_id, r.sensor, r.data_type, r.ts_ms, r.value, s.room, s.building,
       s.source_id IS NOT NULL AS in_registry
FROM readings r LEFT JOIN sensor_sources s ON r.source_id = s.source_id""")

UNREGISTERED_SOURCES_SQL = _with(CLASSIFIED_CTE, """
SELECT source_id, count(*) AS readings, count(DISTINCT topic) AS topics, min(ts_ms) AS first_ts_ms,
       max(ts_ms) AS last_ts_ms
FROM readings WHERE source_id NOT IN (SELECT source_id FROM sensor_sources) GROUP BY source_id""")

_T = "make_timestamptz(r.ts_ms * 1000)"

READINGS_OUTSIDE_SERVICE_SQL = _with(CLASSIFIED_CTE, f"""
SELECT r.source_id, count(*) FILTER (WHERE {_T} < s.registered_at) AS before,
       count(*) FILTER (WHERE s.retired_at IS NOT NULL AND {_T} >= s.retired_at) AS after
FROM readings r JOIN sensor_sources s ON r.source_id = s.source_id
GROUP BY r.source_id HAVING before > 0 OR after > 0""")

OWNED_READINGS_SQL = _with(CLASSIFIED_CTE, f"""
SELECT r.partition, r."offset", r.topic, r.ts_ms, r.value
FROM readings r JOIN sensor_sources s ON r.source_id = s.source_id
WHERE s.registered_at <= {_T} AND (s.retired_at IS NULL OR {_T} < s.retired_at)""")

_PRESENCE = """
, presence AS (
  SELECT partition, "offset", "timestamp", source_id, ts_ms, value,
         (NOT isnan(value) AND value >= 700) AS occupied
  FROM readings WHERE sensor = 'SCD41' AND data_type = 'co2'
)"""

DETECT_PRESENCE_SQL = _with(CLASSIFIED_CTE, _PRESENCE + """
SELECT partition, "offset", source_id, ts_ms, value, occupied FROM presence""")

_STATUS = """
, status AS (
  SELECT source_id, arg_max(ts_ms, (ts_ms, "timestamp", partition, "offset")) AS ts_ms,
         arg_max(value, (ts_ms, "timestamp", partition, "offset")) AS value,
         arg_max(occupied, (ts_ms, "timestamp", partition, "offset")) AS occupied
  FROM presence GROUP BY source_id
)"""

OCCUPANCY_STATUS_SQL = _with(CLASSIFIED_CTE, _PRESENCE + _STATUS + """
SELECT source_id, ts_ms, value, occupied FROM status""")

OCCUPANCY_EPISODES_SQL = _with(DEDUPED_READINGS_CTE, _PRESENCE + """
, o AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY ts_ms, "timestamp", partition, "offset") AS pos_all
        FROM presence),
p AS (SELECT *, pos_all - row_number() OVER (PARTITION BY source_id ORDER BY ts_ms, "timestamp", partition, "offset")
        AS run FROM o WHERE occupied)
SELECT source_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS readings FROM p GROUP BY source_id, run""")

OCCUPANCY_HOURLY_SQL = _with(CLASSIFIED_CTE, _PRESENCE + f"""
SELECT source_id, {_ts('floor(ts_ms / 3600000)::BIGINT * 3600000')} AS hour, count(*) AS readings,
       count(*) FILTER (WHERE occupied) AS occupied_readings,
       count(*) FILTER (WHERE occupied) / count(*) AS share
FROM presence GROUP BY source_id, floor(ts_ms / 3600000)::BIGINT""")

_NORM = "regexp_replace(lower(trim({c}, '" + WHITESPACE + "')), '[ -]+', ' ', 'g')"

ROOM_OCCUPANCY_SQL = _with(CLASSIFIED_CTE, _PRESENCE + _STATUS + f"""
SELECT {_NORM.format(c='s.building')} AS building, {_NORM.format(c='s.room')} AS room, count(*) AS sources,
       count(*) FILTER (WHERE st.occupied) AS occupied_sources, count(*) FILTER (WHERE st.occupied) > 0 AS occupied,
       max(st.ts_ms) AS last_ts_ms
FROM status st JOIN sensor_sources s ON st.source_id = s.source_id
WHERE s.room IS NOT NULL GROUP BY 1, 2""")

_LABELS = """
, labels AS (
  SELECT DISTINCT ON (label_id) * FROM presence_labels
  WHERE occupied IS NOT NULL AND observed_to IS NOT NULL
)"""

PRESENCE_RULE_ACCURACY_SQL = _with(DEDUPED_READINGS_CTE, _PRESENCE + _LABELS + """
, pairs AS (
  SELECT p.source_id, p.occupied AS rule, l.occupied AS label
  FROM presence p JOIN labels l ON p.source_id = l.source_id
   AND l.observed_from <= make_timestamptz(p.ts_ms * 1000) AND make_timestamptz(p.ts_ms * 1000) < l.observed_to
)
SELECT source_id, count(*) FILTER (WHERE rule AND label) AS tp, count(*) FILTER (WHERE rule AND NOT label) AS fp,
       count(*) FILTER (WHERE NOT rule AND label) AS fn, count(*) FILTER (WHERE NOT rule AND NOT label) AS tn,
       count(*) FILTER (WHERE rule = label) / count(*) AS accuracy
FROM pairs GROUP BY source_id""")

LABEL_CONFLICTS_SQL = """
WITH labels AS (
  SELECT DISTINCT ON (label_id) * FROM presence_labels
  WHERE occupied IS NOT NULL AND observed_to IS NOT NULL
)
SELECT a.source_id, a.label_id AS label_a, b.label_id AS label_b,
       make_timestamp(epoch_us(greatest(a.observed_from, b.observed_from))) AS overlap_from,
       make_timestamp(epoch_us(least(a.observed_to, b.observed_to))) AS overlap_to
FROM labels a JOIN labels b ON a.source_id = b.source_id AND a.label_id < b.label_id
WHERE a.occupied <> b.occupied AND greatest(a.observed_from, b.observed_from) < least(a.observed_to, b.observed_to)"""

HISTORY_ARCHIVE_SQL = _with(DEDUPED_READINGS_CTE, """
SELECT partition, "offset", topic, source_id, sensor, data_type, ts_ms, value,
       (DATE '1970-01-01' + floor(ts_ms / 86400000)::INTEGER) AS day
FROM readings""")

CSV_LOG_REPLAY_SQL = _with(CLASSIFIED_CTE, """
SELECT topic, ts_ms, value FROM readings""")

CSV_LOG_EXPORT_SQL = _with(CLASSIFIED_CTE, """
SELECT (DATE '1970-01-01' + floor(ts_ms / 86400000)::INTEGER) AS day, topic, ts_ms, value FROM readings""")

# --- Per-series topics ------------------------------------------------------

TOPIC_RECORDS_CTE = f"""
records AS (
  SELECT topic, partition, "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
         try(decode(value)) AS payload,
         row_number() OVER (PARTITION BY topic ORDER BY "timestamp", partition, "offset") AS seq
  FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_feed)
),
topic_values AS (
  SELECT *, {_number(_strip('payload'))} AS value FROM records
),
valid AS (SELECT topic, partition, "offset", "timestamp", seq, value FROM topic_values WHERE value IS NOT NULL),
commands AS (
  SELECT *, CASE WHEN NOT isnan(value) AND value > 700 THEN 'yes' ELSE 'no' END AS command
  FROM valid WHERE regexp_full_match(topic, 'sensors-[^-]+-SCD41-co2')
)"""

READ_TOPICS_SQL = _with(TOPIC_RECORDS_CTE, """
SELECT topic, partition, "offset", "timestamp", payload, seq FROM records""")

PARSE_TOPIC_VALUES_SQL = _with(TOPIC_RECORDS_CTE, """
SELECT topic, partition, "offset", "timestamp", seq, value FROM valid""")

THRESHOLD_COMMAND_SQL = _with(TOPIC_RECORDS_CTE, """
SELECT topic, partition, "offset", seq, value, command FROM commands""")

THRESHOLD_COMMAND_STREAM_SQL = _with(TOPIC_RECORDS_CTE, """
SELECT topic, partition, "offset", value, command FROM commands""")

THRESHOLD_CROSSINGS_SQL = _with(TOPIC_RECORDS_CTE, """
, c AS (SELECT *, lag(command) OVER (PARTITION BY topic ORDER BY seq) AS prev FROM commands)
SELECT topic, partition, "offset", seq, command FROM c WHERE prev IS NULL OR prev <> command""")

ROLLING_MEAN_SQL = _with(TOPIC_RECORDS_CTE, """
, light AS (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY seq) AS k FROM valid
  WHERE regexp_full_match(topic, 'sensors-[^-]+-BH1750-illumination')
),
framed AS (
  SELECT *, count(*) OVER w AS n, avg(value) OVER w AS avg
  FROM light WINDOW w AS (PARTITION BY topic ORDER BY k ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT topic, partition, "offset", k, n, avg FROM framed WHERE k % 2 = 0""")

TOPIC_FEED_QUALITY_SQL = f"""
WITH per_record AS (
  SELECT topic, partition, "offset", count(*) AS rows, any_value(value) AS value FROM topic_feed GROUP BY 1, 2, 3
),
v AS (SELECT topic, rows, {_number(_strip('try(decode(value))'))} AS value FROM per_record)
SELECT topic, sum(rows)::BIGINT AS loaded, count(*) AS records, count(value) AS valid,
       count(*) - count(value) AS invalid,
       count(*) FILTER (WHERE isnan(value) OR isinf(value)) AS nan_or_inf
FROM v GROUP BY topic"""

WINDOW_CORRECTIONS_SQL = _with(DEDUPED_READINGS_CTE, f"""
, m AS (SELECT *, max(ts_ms) OVER (ORDER BY "timestamp", partition, "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM readings),
e AS (SELECT topic, value, floor(ts_ms / 30000)::BIGINT * 30000 + 30000 + k * 30000 AS end_ms, seen
      FROM m, range(10) AS r(k)),
l AS (SELECT *, coalesce(end_ms <= seen - 5000, false) AS late FROM e)
SELECT topic, {_ts('end_ms - 300000')} AS window_start, {_ts('end_ms')} AS window_end, count(*) AS n,
       count(*) FILTER (WHERE late) AS missed, min(value) FILTER (WHERE NOT late) AS live_min,
       coalesce(max(value) FILTER (WHERE NOT late AND NOT isnan(value)), max(value) FILTER (WHERE NOT late)) AS live_max,
       avg(value) FILTER (WHERE NOT late) AS live_avg, min(value) AS min, {_max('value')} AS max, avg(value) AS avg
FROM l GROUP BY topic, end_ms HAVING bool_or(late)""")

SILENCE_ALERTS_SQL = _with(CLASSIFIED_CTE, """
, t AS (SELECT source_id, "timestamp" AS last_seen,
               lead("timestamp") OVER (PARTITION BY source_id ORDER BY "timestamp") AS back_at FROM readings)
SELECT source_id, last_seen, back_at FROM t
WHERE coalesce(back_at, (SELECT max("timestamp") FROM lines)) > last_seen + INTERVAL 5 MINUTES""")

THRESHOLD_CALIBRATION_SQL = _with(DEDUPED_READINGS_CTE, _PRESENCE + _LABELS + """
, per_source AS (
  SELECT p.source_id, p.value, l.occupied AS label
  FROM presence p JOIN labels l ON p.source_id = l.source_id
   AND l.observed_from <= make_timestamptz(p.ts_ms * 1000) AND make_timestamptz(p.ts_ms * 1000) < l.observed_to
),
pairs AS (SELECT * FROM per_source UNION ALL SELECT NULL, value, label FROM per_source),
histogram AS (SELECT source_id, value, label, count(*) AS n FROM pairs GROUP BY ALL),
candidates AS (SELECT source_id, value AS t FROM pairs WHERE NOT isnan(value)
               UNION SELECT source_id, unnest([700.0, 'inf'::DOUBLE]) FROM pairs),
judged AS (SELECT c.source_id, t, sum(n) AS pairs,
                  sum(n) FILTER (WHERE (NOT isnan(value) AND value >= t) = label) AS hits
           FROM candidates c JOIN histogram h ON c.source_id IS NOT DISTINCT FROM h.source_id GROUP BY ALL)
SELECT source_id, max(pairs)::BIGINT AS pairs, arg_max(t, (coalesce(hits, 0), -abs(t - 700), -t)) AS threshold,
       max(coalesce(hits, 0)) / max(pairs) AS accuracy,
       max(coalesce(hits, 0)) FILTER (WHERE t = 700) / max(pairs) AS accuracy_700
FROM judged GROUP BY source_id""")

ROOM_USAGE_SQL = _with(CLASSIFIED_CTE, _PRESENCE + f"""
, r AS (SELECT {_NORM.format(c='s.building')} AS building, {_NORM.format(c='s.room')} AS room, r.*,
               (DATE '1970-01-01' + floor(ts_ms / 86400000)::INTEGER) AS day, floor(ts_ms / 30000) AS bucket
        FROM presence r JOIN sensor_sources s ON r.source_id = s.source_id
        WHERE s.room IS NOT NULL AND s.registered_at <= {_T} AND (s.retired_at IS NULL OR {_T} < s.retired_at))
SELECT building, room, day, count(DISTINCT source_id) AS sources, count(DISTINCT bucket) AS observed_buckets,
       count(DISTINCT bucket) FILTER (WHERE occupied) AS occupied_buckets,
       count(DISTINCT bucket) FILTER (WHERE occupied) / count(DISTINCT bucket) AS share,
       min(ts_ms) FILTER (WHERE occupied) AS first_occupied_ms, max(ts_ms) FILTER (WHERE occupied) AS last_occupied_ms,
       max(value) FILTER (WHERE NOT isnan(value)) AS co2_max
FROM r GROUP BY building, room, day""")

TWIN_SENSORS_SQL = _with(DEDUPED_READINGS_CTE, """
, t AS (SELECT source_id, floor(ts_ms / 30000)::BIGINT AS bucket, value, sensor || '/' || data_type AS channel
        FROM readings WHERE isfinite(value)),
b AS (
  SELECT source_id, 'temperature' AS quantity, bucket, avg(value) FILTER (WHERE channel = 'SCD41/temperature') AS a,
         avg(value) FILTER (WHERE channel = 'DPS310/temperature') AS b FROM t GROUP BY ALL
  UNION ALL
  SELECT source_id, 'illumination', bucket, avg(value) FILTER (WHERE channel = 'BH1750/illumination'),
         avg(value) FILTER (WHERE channel = 'RPR/0521rs_illumination') FROM t GROUP BY ALL
)
SELECT source_id, quantity, (DATE '1970-01-01' + floor(bucket / 2880)::INTEGER) AS day, count(*) AS n,
       median(a) AS median_first, median(b) AS median_second, median(abs(a - b)) AS median_abs_diff
FROM b WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY 1, 2, 3""")
