"""Reference SQL (DuckDB dialect) for the live-feed views, over the whole
``phase_feed`` table at once: what the stream must add up to when every
message has arrived."""

from __future__ import annotations

from phasewise.plans.reference_sql import parsed_lines

# One row per message, with its earliest arrival (and that copy's line).
_MESSAGES = """(SELECT msg_id, arg_min(trace_id, arrived_at) AS trace_id, min(arrived_at) AS arrived_at,
         arg_min(line, arrived_at) AS line
  FROM phase_feed GROUP BY msg_id)"""

FEED_PHASES = parsed_lines(_MESSAGES, "msg_id, trace_id, arrived_at")

_JOBS = "CASE WHEN njobs = 1 THEN [array_to_string(jobs, ',')] ELSE jobs END"

STREAMING_INGEST_PHASE_FEED = f"WITH {FEED_PHASES}\nSELECT * FROM good"

STREAMING_IDLE_TIME_BY_TRACE = f"""WITH {FEED_PHASES}
SELECT trace_id, coalesce(sum(CASE WHEN jobs = ['-1'] THEN duration END), 0.0) AS idle_duration
FROM good GROUP BY trace_id"""

STREAMING_TOP_JOBS = f"""WITH {FEED_PHASES},
t AS (SELECT job, sum(duration) AS total_duration
      FROM (SELECT unnest({_JOBS}) AS job, duration FROM good WHERE patterns <> ['-1']) GROUP BY job)
SELECT CAST(row_number() OVER (ORDER BY total_duration DESC, job) AS INTEGER) AS rank, job, total_duration
FROM t ORDER BY total_duration DESC, job LIMIT 10"""

STREAMING_LATE_ARRIVALS = f"""WITH {FEED_PHASES},
e AS (SELECT trace_id, arrived_at, make_timestamp(CAST(phase_end AS BIGINT)) AS end_ts
      FROM good WHERE regexp_full_match(phase_end, '[+-]?[0-9]+'))
SELECT trace_id, count(*) AS messages,
       sum(CASE WHEN arrived_at > end_ts + INTERVAL 30 MINUTE THEN 1 ELSE 0 END) AS late
FROM e GROUP BY trace_id"""

STREAMING_HOURLY_ACTIVE_TIME = f"""WITH {FEED_PHASES},
h AS (SELECT trace_id, arrived_at, duration,
             CAST(floor(CAST(phase_start AS BIGINT) / 3600000000) AS BIGINT) * 3600000000 AS hour_us
      FROM good WHERE jobs <> ['-1'] AND regexp_full_match(phase_start, '[+-]?[0-9]+'))
SELECT trace_id, make_timestamp(hour_us) AS hour, sum(duration) AS active_duration, count(*) AS phases
FROM h WHERE arrived_at <= make_timestamp(hour_us + 3 * 3600000000)
GROUP BY trace_id, hour_us"""

STREAMING_PATTERN_TIME_SLOTS = f"""WITH {FEED_PHASES}
SELECT msg_id, trace_id, phase_start, phase_end FROM good
WHERE npatterns >= 4 AND list_contains(patterns, '1') AND list_contains(patterns, '2')
  AND list_contains(patterns, '3') AND list_contains(patterns, '4')"""

STREAMING_BAD_LINES_BY_REASON = f"""WITH {FEED_PHASES}
SELECT trace_id, reason, count(*) AS messages FROM classified WHERE reason IS NOT NULL GROUP BY trace_id, reason"""

# Reference SQL per view name.
FEED_SQL = {
}
