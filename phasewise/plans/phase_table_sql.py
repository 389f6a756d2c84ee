"""Reference SQL (DuckDB dialect) for the analyses of the ``phases`` table.

Plain statements over the tables registered as views under their own names,
used to test the Spark plans. Approximate analyses have no entry: their
answers are checked against error bounds instead.
"""

from __future__ import annotations

# Phases with a finite duration.
_USABLE = "SELECT * FROM phases WHERE duration IS NOT NULL AND isfinite(duration)"
# Ids of a list; a list whose stored count is 1 is one id.
_JOBS = "CASE WHEN njobs = 1 THEN [array_to_string(jobs, ',')] ELSE jobs END"
_PATTERNS = "CASE WHEN npatterns = 1 THEN [array_to_string(patterns, ',')] ELSE patterns END"


def _quantile(p: float, col: str = "x") -> str:
    return f"list_sort(list({col}))[CAST(floor(count(*) * {p}::DOUBLE) AS BIGINT) + 1]"


DISTINCT_JOBS_BY_TRACE = """SELECT trace_id, count(DISTINCT job) AS jobs
FROM (SELECT trace_id, unnest(CASE WHEN len(jobs) = 0 THEN [NULL] ELSE jobs END) AS job
      FROM phases WHERE jobs <> ['-1'])
GROUP BY trace_id"""

DURATION_QUANTILES_BY_TRACE = f"""WITH v AS (SELECT trace_id, duration AS x FROM ({_USABLE}) WHERE jobs <> ['-1']),
q AS (SELECT trace_id, {_quantile(0.01)} AS q01, {_quantile(0.05)} AS q05, {_quantile(0.5)} AS q50,
             {_quantile(0.95)} AS q95, {_quantile(0.99)} AS q99 FROM v GROUP BY trace_id)
SELECT trace_id, unnest([0.01, 0.05, 0.5, 0.95, 0.99]::DOUBLE[]) AS p, unnest([q01, q05, q50, q95, q99]) AS value FROM q"""

DURATION_DISTRIBUTION_BY_TRACE = f"""WITH v AS (SELECT trace_id, duration AS x FROM ({_USABLE}) WHERE jobs <> ['-1'])
SELECT trace_id, count(*) AS n, avg(x) AS mean, min(x) AS min, max(x) AS max,
       {_quantile(0.25)} AS q1, {_quantile(0.5)} AS median, {_quantile(0.75)} AS q3
FROM v GROUP BY trace_id"""


def _histogram_by_trace(values: str, k: int) -> str:
    return f"""WITH v AS ({values}),
b AS (SELECT trace_id, min(x) AS lo, max(x) AS hi FROM v GROUP BY trace_id),
g AS (SELECT b.trace_id, lo, hi, r.i FROM b CROSS JOIN range(0, {k}) r(i) WHERE hi > lo OR r.i = 0),
c AS (SELECT v.trace_id,
             CASE WHEN hi > lo THEN least(CAST(floor((x - lo) / (hi - lo) * {k}) AS BIGINT), {k - 1}) ELSE 0 END AS i,
             count(*) AS n
      FROM v JOIN b ON v.trace_id = b.trace_id GROUP BY ALL)
SELECT g.trace_id, CAST(g.i AS INTEGER) AS bucket,
       CASE WHEN hi > lo THEN lo + (g.i * (hi - lo)) / {k} ELSE lo END AS lower,
       CASE WHEN hi > lo AND g.i < {k - 1} THEN lo + ((g.i + 1) * (hi - lo)) / {k} ELSE hi END AS upper,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.i = c.i AND g.trace_id = c.trace_id"""


DURATION_HISTOGRAM_BY_TRACE = _histogram_by_trace(
    f"SELECT trace_id, duration AS x FROM ({_USABLE}) WHERE jobs <> ['-1']", 10
)
PATTERN_COUNT_HISTOGRAM_BY_TRACE = _histogram_by_trace(
    "SELECT trace_id, CAST(npatterns AS DOUBLE) AS x FROM phases WHERE jobs <> ['-1'] AND npatterns IS NOT NULL", 5
)

_JOB_TOTALS_BY_TRACE = f"""SELECT trace_id, job, sum(duration) AS total_duration
FROM (SELECT trace_id, unnest({_JOBS}) AS job, duration FROM ({_USABLE}) WHERE patterns <> ['-1'])
GROUP BY trace_id, job"""

JOB_TOTAL_STATS_BY_TRACE = f"""WITH v AS (SELECT trace_id, total_duration AS x FROM ({_JOB_TOTALS_BY_TRACE}))
SELECT trace_id, count(*) AS n, avg(x) AS mean, min(x) AS min, max(x) AS max,
       {_quantile(0.25)} AS q1, {_quantile(0.5)} AS median, {_quantile(0.75)} AS q3
FROM v GROUP BY trace_id"""

TOP_JOBS_BY_TRACE = f"""SELECT * FROM (
  SELECT trace_id, CAST(row_number() OVER (PARTITION BY trace_id ORDER BY total_duration DESC, job) AS INTEGER) AS rank,
         job, total_duration
  FROM ({_JOB_TOTALS_BY_TRACE})) WHERE rank <= 10"""

APPROX_TOP_JOBS = f"""SELECT CAST(row_number() OVER (ORDER BY total_duration DESC, job) AS INTEGER) AS rank, job, total_duration
FROM (SELECT job, sum(duration) AS total_duration
      FROM (SELECT unnest({_JOBS}) AS job, duration FROM ({_USABLE}) WHERE patterns <> ['-1']) GROUP BY job)
ORDER BY total_duration DESC, job LIMIT 10"""

_PATTERN_TOTALS = f"""SELECT pattern, sum(duration) AS total_duration
FROM (SELECT unnest({_PATTERNS}) AS pattern, duration FROM ({_USABLE}) WHERE npatterns <> 0) GROUP BY pattern"""

TOP_PATTERNS_KEEP_TIES = f"""WITH t AS ({_PATTERN_TOTALS}),
s AS (SELECT pattern, total_duration,
             CASE WHEN sum(total_duration) OVER () = 0 THEN NULL
                  ELSE total_duration / sum(total_duration) OVER () * 100 END AS pct FROM t)
SELECT CAST(row_number() OVER (ORDER BY pct DESC NULLS LAST, pattern) AS INTEGER) AS rank, pattern, total_duration, pct
FROM s ORDER BY pct DESC NULLS LAST, pattern LIMIT 10"""


def _share_by_trace(members: str) -> str:
    return f"""WITH t AS (SELECT trace_id, pattern, sum(duration) AS total_duration FROM ({members}) GROUP BY trace_id, pattern)
SELECT trace_id, pattern, total_duration,
       CASE WHEN sum(total_duration) OVER (PARTITION BY trace_id) = 0 THEN NULL
            ELSE total_duration / sum(total_duration) OVER (PARTITION BY trace_id) * 100 END AS pct
FROM t"""


PATTERN_SHARE_BY_TRACE = _share_by_trace(
    f"SELECT trace_id, unnest({_PATTERNS}) AS pattern, duration FROM ({_USABLE}) WHERE npatterns <> 0"
)
SINGLE_PATTERN_SHARE_BY_TRACE = _share_by_trace(
    f"SELECT trace_id, array_to_string(patterns, ',') AS pattern, duration FROM ({_USABLE}) WHERE npatterns = 1"
)

JOB_TIME_SHARE = f"""WITH t AS (SELECT job, sum(duration) AS total_duration
  FROM (SELECT unnest({_JOBS}) AS job, duration FROM ({_USABLE}) WHERE jobs <> ['-1']) GROUP BY job)
SELECT job, total_duration,
       CASE WHEN sum(total_duration) OVER () = 0 THEN NULL ELSE total_duration / sum(total_duration) OVER () * 100 END AS pct
FROM t"""

_FINITE = "duration IS NOT NULL AND isfinite(duration)"

IDLE_TIME_BY_TRACE = f"""SELECT trace_id,
       coalesce(sum(CASE WHEN {_FINITE} AND jobs = ['-1'] THEN duration END), 0.0) AS idle_duration
FROM phases GROUP BY trace_id"""

IDLE_SHARE_BY_TRACE = f"""WITH t AS (
  SELECT trace_id,
         coalesce(sum(CASE WHEN {_FINITE} THEN duration END), 0.0) AS total_duration,
         coalesce(sum(CASE WHEN {_FINITE} AND jobs = ['-1'] THEN duration END), 0.0) AS idle_duration
  FROM phases GROUP BY trace_id)
SELECT trace_id, total_duration, idle_duration,
       CASE WHEN total_duration = 0 THEN NULL ELSE idle_duration / total_duration * 100 END AS idle_pct FROM t"""

_CLUSTERED = """SELECT p.*, lower(trim(t.cluster)) AS cluster FROM phases p LEFT JOIN traces t ON p.trace_id = t.trace_id"""

IDLE_SHARE_BY_CLUSTER = f"""WITH t AS (
  SELECT cluster,
         coalesce(sum(CASE WHEN {_FINITE} THEN duration END), 0.0) AS total_duration,
         coalesce(sum(CASE WHEN {_FINITE} AND jobs = ['-1'] THEN duration END), 0.0) AS idle_duration
  FROM ({_CLUSTERED}) GROUP BY cluster)
SELECT cluster, total_duration, idle_duration,
       CASE WHEN total_duration = 0 THEN NULL ELSE idle_duration / total_duration * 100 END AS idle_pct FROM t"""

DURATION_SUMMARY_BY_CLUSTER = f"""SELECT cluster, count(*) AS n, avg(duration) AS mean, min(duration) AS min, max(duration) AS max
FROM ({_CLUSTERED}) WHERE {_FINITE} GROUP BY cluster"""

JOB_CONCURRENCY_HISTOGRAM = f"""WITH r AS (
  SELECT cluster, njobs::DOUBLE AS x, duration FROM ({_CLUSTERED})
  WHERE {_FINITE} AND duration > 0 AND jobs <> ['-1'] AND njobs IS NOT NULL),
e AS (SELECT cluster, min(x) AS lo, max(x) AS hi, sum(duration) AS total FROM r GROUP BY cluster),
b AS (SELECT *, unnest(CASE WHEN lo < hi THEN [0, 1, 2, 3, 4] ELSE [0] END) AS bucket FROM e),
p AS (SELECT r.cluster, CASE WHEN lo < hi THEN least(floor((x - lo) / (hi - lo) * 5), 4) ELSE 0 END AS bucket, sum(duration) AS t
      FROM r JOIN e ON r.cluster IS NOT DISTINCT FROM e.cluster GROUP BY ALL)
SELECT b.cluster, b.bucket::INT AS bucket, lo + b.bucket * (hi - lo) / 5 AS lower,
       CASE WHEN lo = hi OR b.bucket = 4 THEN hi ELSE lo + (b.bucket + 1) * (hi - lo) / 5 END AS upper,
       coalesce(t, 0.0) AS total_duration, coalesce(t, 0.0) / total * 100 AS pct
FROM b LEFT JOIN p ON b.cluster IS NOT DISTINCT FROM p.cluster AND b.bucket = p.bucket"""

JOB_PHASE_MEMBERSHIPS = f"""SELECT trace_id, phase_start, phase_end, duration, unnest({_JOBS}) AS job
FROM phases WHERE jobs <> ['-1']"""

PATTERN_PHASE_MEMBERSHIPS = f"""SELECT trace_id, phase_start, phase_end, duration, unnest({_PATTERNS}) AS pattern
FROM phases WHERE patterns <> ['-1']"""

JOB_PATTERN_TIME = f"""SELECT job, pattern, sum(duration) AS total_duration, count(*) AS phases
FROM (SELECT unnest(jobs) AS job, patterns, duration FROM ({_USABLE}) WHERE jobs <> ['-1'] AND patterns <> ['-1']) j,
     unnest(j.patterns) AS u(pattern)
GROUP BY job, pattern"""

PATTERN_PAIR_TIME = """WITH r AS (SELECT list_distinct(patterns) AS ids, duration, row_number() OVER () AS rid
                      FROM phases WHERE patterns <> ['-1']),
u AS (SELECT rid, duration, unnest(ids) AS id FROM r)
SELECT a.id AS pattern_a, b.id AS pattern_b, count(*) AS phases,
       coalesce(sum(CASE WHEN a.duration IS NOT NULL AND isfinite(a.duration) THEN a.duration END), 0.0) AS total_duration
FROM u a JOIN u b ON a.rid = b.rid AND a.id < b.id
GROUP BY a.id, b.id"""

JOB_PRESENCE_SPAN = f"""SELECT job, count(*) AS phases,
       coalesce(sum(CASE WHEN {_FINITE} THEN duration END), 0.0) AS total_duration,
       min(s) AS first_start, max(e) AS last_end
FROM (SELECT unnest(list_distinct(jobs)) AS job, duration,
             CAST(phase_start AS BIGINT) AS s, CAST(phase_end AS BIGINT) AS e
      FROM phases
      WHERE jobs <> ['-1'] AND regexp_full_match(phase_start, '[+-]?[0-9]+') AND regexp_full_match(phase_end, '[+-]?[0-9]+'))
GROUP BY job"""

PHASE_ENCODING_ISSUES = """SELECT trace_id, phase_start, phase_end, duration, issue FROM (
  SELECT trace_id, phase_start, phase_end, duration, unnest([
    CASE WHEN (jobs = ['-1']) <> (patterns = ['-1']) THEN 'idle_mismatch' END,
    CASE WHEN npatterns IS NULL THEN 'npatterns_null' END,
    CASE WHEN njobs IS NULL THEN 'njobs_null' END,
    CASE WHEN npatterns IS NOT NULL AND npatterns <> (CASE WHEN patterns = ['-1'] THEN 0 ELSE len(patterns) END)
         THEN 'npatterns_wrong' END,
    CASE WHEN njobs IS NOT NULL AND njobs <> (CASE WHEN jobs = ['-1'] THEN 0 ELSE len(jobs) END)
         THEN 'njobs_wrong' END]) AS issue
  FROM phases) WHERE issue IS NOT NULL"""

DISTINCT_PHASES = """SELECT DISTINCT trace_id, phase_start, phase_end, duration, patterns, npatterns, jobs, njobs FROM phases"""

_TIMED = f"""SELECT DISTINCT *, CAST(phase_start AS BIGINT) AS s, CAST(phase_end AS BIGINT) AS e
FROM ({DISTINCT_PHASES})
WHERE regexp_full_match(phase_start, '[+-]?[0-9]+') AND regexp_full_match(phase_end, '[+-]?[0-9]+')"""

TRACE_CONTINUITY_CHECK = f"""SELECT trace_id, prev_end, next_start, gap FROM (
  SELECT trace_id, lag(e) OVER (PARTITION BY trace_id ORDER BY s, e) AS prev_end, s AS next_start,
         s - lag(e) OVER (PARTITION BY trace_id ORDER BY s, e) AS gap
  FROM ({_TIMED})) WHERE prev_end IS NOT NULL AND gap <> 0"""

BUSY_PERIODS = f"""WITH a AS (SELECT trace_id, s, e FROM ({_TIMED}) WHERE jobs <> ['-1']),
m AS (SELECT *, max(e) OVER (PARTITION BY trace_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM a),
n AS (SELECT *, sum(CASE WHEN seen IS NULL OR s > seen THEN 1 ELSE 0 END)
                OVER (PARTITION BY trace_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pid FROM m)
SELECT trace_id, min(s) AS period_start, max(e) AS period_end, count(*) AS phases, max(e) - min(s) AS busy_duration
FROM n GROUP BY trace_id, pid"""

BATCH_PATTERN_SEARCH = """SELECT s.search_id, p.trace_id, p.phase_start, p.phase_end
FROM pattern_searches s JOIN phases p
  ON len(s.wanted) > 0 AND p.npatterns >= len(s.wanted) AND list_has_all(p.patterns, s.wanted)"""

PATTERN_TRANSITIONS = f"""WITH t AS (
  SELECT trace_id, s, e, array_to_string(list_sort(list_distinct(patterns)), ',') AS pattern_set FROM ({_TIMED})),
p AS (SELECT pattern_set, lag(pattern_set) OVER (PARTITION BY trace_id ORDER BY s, e, pattern_set) AS prev FROM t)
SELECT prev AS from_patterns, pattern_set AS to_patterns, count(*) AS transitions
FROM p WHERE prev IS NOT NULL AND prev <> pattern_set GROUP BY prev, pattern_set"""

HOURLY_IDLE_SHARE_BY_TRACE = f"""WITH h AS (
  SELECT *, CAST(floor(CAST(phase_start AS BIGINT) / 3600000000) AS BIGINT) * 3600000000 AS hour_us
  FROM phases WHERE regexp_full_match(phase_start, '[+-]?[0-9]+')),
t AS (SELECT trace_id, hour_us,
             coalesce(sum(CASE WHEN {_FINITE} THEN duration END), 0.0) AS total_duration,
             coalesce(sum(CASE WHEN {_FINITE} AND jobs = ['-1'] THEN duration END), 0.0) AS idle_duration
      FROM h GROUP BY trace_id, hour_us)
SELECT trace_id, make_timestamp(hour_us) AS hour, total_duration, idle_duration,
       CASE WHEN total_duration = 0 THEN NULL ELSE idle_duration / total_duration * 100 END AS idle_pct FROM t"""

# Reference SQL per analysis name.
PHASE_TABLE_SQL = {
    "distinct_jobs_by_trace": DISTINCT_JOBS_BY_TRACE,
    "duration_quantiles_by_trace": DURATION_QUANTILES_BY_TRACE,
    "duration_distribution_by_trace": DURATION_DISTRIBUTION_BY_TRACE,
    "duration_histogram_by_trace": DURATION_HISTOGRAM_BY_TRACE,
    "pattern_count_histogram_by_trace": PATTERN_COUNT_HISTOGRAM_BY_TRACE,
    "job_total_stats_by_trace": JOB_TOTAL_STATS_BY_TRACE,
    "top_jobs_by_trace": TOP_JOBS_BY_TRACE,
    "approx_top_jobs": APPROX_TOP_JOBS,
    "top_patterns_keep_ties": TOP_PATTERNS_KEEP_TIES,
    "pattern_share_by_trace": PATTERN_SHARE_BY_TRACE,
    "single_pattern_share_by_trace": SINGLE_PATTERN_SHARE_BY_TRACE,
    "job_time_share": JOB_TIME_SHARE,
    "idle_time_by_trace": IDLE_TIME_BY_TRACE,
    "idle_share_by_trace": IDLE_SHARE_BY_TRACE,
    "idle_share_by_cluster": IDLE_SHARE_BY_CLUSTER,
    "duration_summary_by_cluster": DURATION_SUMMARY_BY_CLUSTER,
    "job_concurrency_histogram": JOB_CONCURRENCY_HISTOGRAM,
    "job_phase_memberships": JOB_PHASE_MEMBERSHIPS,
    "pattern_phase_memberships": PATTERN_PHASE_MEMBERSHIPS,
    "job_pattern_time": JOB_PATTERN_TIME,
    "pattern_pair_time": PATTERN_PAIR_TIME,
    "job_presence_span": JOB_PRESENCE_SPAN,
    "phase_encoding_issues": PHASE_ENCODING_ISSUES,
    "distinct_phases": DISTINCT_PHASES,
    "trace_continuity_check": TRACE_CONTINUITY_CHECK,
    "busy_periods": BUSY_PERIODS,
    "batch_pattern_search": BATCH_PATTERN_SEARCH,
    "pattern_transitions": PATTERN_TRANSITIONS,
    "hourly_idle_share_by_trace": HOURLY_IDLE_SHARE_BY_TRACE,
}
