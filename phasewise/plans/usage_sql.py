"""Reference SQL (DuckDB dialect) for :mod:`phasewise.plans.usage`, by plain definitions."""

from __future__ import annotations

_INTEGER = r"'[+-]?[0-9]+'"
_TIMED = f"""SELECT *, TRY_CAST(phase_start AS BIGINT) AS s, TRY_CAST(phase_end AS BIGINT) AS e FROM phases
WHERE regexp_full_match(phase_start, {_INTEGER}) AND regexp_full_match(phase_end, {_INTEGER})"""

# Jobs are swept day by day; parts of a job's time that an earlier row covers are taken off.
CLUSTER_PEAK_JOBS = f"""WITH r AS (
  SELECT lower(trim(t.cluster)) AS cluster, unnest(list_distinct(jobs)) AS job, s, e
  FROM ({_TIMED}) p LEFT JOIN traces t USING (trace_id) WHERE jobs <> ['-1'] AND s < e),
d AS (SELECT *, unnest(range(CAST(floor(s / 86400000000) AS BIGINT), CAST(floor((e - 1) / 86400000000) AS BIGINT) + 1)) AS day FROM r),
c AS (SELECT cluster, day, job, greatest(s, day * 86400000000) AS a, least(e, (day + 1) * 86400000000) AS b FROM d),
u AS (SELECT cluster, day, b,
             greatest(a, coalesce(max(b) OVER (PARTITION BY cluster, day, job ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), a)) AS a
      FROM c),
m AS (SELECT cluster, day, moment, sum(n) AS n
      FROM (SELECT cluster, day, a AS moment, 1 AS n FROM u WHERE a < b UNION ALL SELECT cluster, day, b, -1 FROM u WHERE a < b) GROUP BY ALL),
w AS (SELECT cluster, day, sum(n) OVER o AS n, lead(moment) OVER o - moment AS lasts FROM m WINDOW o AS (PARTITION BY cluster, day ORDER BY moment))
SELECT cluster, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, CAST(max(n) AS BIGINT) AS peak_jobs,
       CAST(sum(CASE WHEN n > 0 THEN lasts END) AS BIGINT) AS busy_duration
FROM w GROUP BY cluster, day"""

PATTERN_SEQUENCE_SLOTS = f"""WITH t AS ({_TIMED}),
a AS (SELECT DISTINCT trace_id, s, e FROM t WHERE npatterns >= 2 AND list_has_all(patterns, ['1', '2'])),
b AS (SELECT DISTINCT trace_id, s, e FROM t WHERE npatterns >= 2 AND list_has_all(patterns, ['3', '4'])),
f AS (SELECT a.trace_id, a.s AS phase_start, a.e AS phase_end, b.s AS next_start, b.e AS next_end,
             row_number() OVER (PARTITION BY a.trace_id, a.s, a.e ORDER BY b.s, b.e) AS k
      FROM a JOIN b ON a.trace_id = b.trace_id AND b.s > a.s AND b.s >= a.e AND b.s <= a.e + 600000000)
SELECT trace_id, phase_start, phase_end, next_start, next_end FROM f WHERE k = 1"""

IDLE_SHARE_SHIFTS = f"""WITH h AS (
  SELECT trace_id, CAST(floor(CAST(phase_start AS BIGINT) / 3600000000) AS BIGINT) AS hour,
         sum(CASE WHEN jobs = ['-1'] THEN duration ELSE 0 END) / sum(duration) * 100 AS pct
  FROM phases WHERE isfinite(duration) AND duration > 0 AND regexp_full_match(phase_start, {_INTEGER}) GROUP BY ALL),
v AS (SELECT trace_id, hour, var_pop(pct) OVER t * count(*) OVER t AS whole, max(pct) OVER t > min(pct) OVER t AS differs,
             var_pop(pct) OVER a * count(*) OVER a + var_pop(pct) OVER b * count(*) OVER b AS error,
             avg(pct) OVER a AS before_pct, avg(pct) OVER b AS after_pct, count(*) OVER a AS n
      FROM h WINDOW t AS (PARTITION BY trace_id),
        a AS (PARTITION BY trace_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        b AS (PARTITION BY trace_id ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
m AS (SELECT *, min(error) OVER (PARTITION BY trace_id) AS least FROM v WHERE n > 0 AND differs)
SELECT trace_id, make_timestamp(min(hour) * 3600000000) AS hour, arg_min(before_pct, hour) AS before_pct,
       arg_min(after_pct, hour) AS after_pct, (1 - arg_min(error / whole, hour)) * 100 AS explained_pct
FROM m WHERE error <= least + whole * 1e-9 GROUP BY trace_id"""

USAGE_SQL = {
    "cluster_peak_jobs": CLUSTER_PEAK_JOBS,
    "pattern_sequence_slots": PATTERN_SEQUENCE_SLOTS,
    "idle_share_shifts": IDLE_SHARE_SHIFTS,
}
