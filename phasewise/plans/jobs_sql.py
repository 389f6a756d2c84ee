"""Reference SQL (DuckDB dialect) for :mod:`phasewise.plans.history` and :mod:`phasewise.plans.jobs`, by plain definitions."""

from __future__ import annotations

from phasewise.plans.phase_table_sql import DISTINCT_PHASES
from phasewise.plans.reference_sql import parsed_lines
from phasewise.streaming.feed_sql import STREAMING_INGEST_PHASE_FEED

_COLUMNS = "trace_id, phase_start, phase_end, duration, patterns, npatterns, jobs, njobs"

PHASE_HISTORY = f"""SELECT {_COLUMNS} FROM phases
UNION SELECT {_COLUMNS} FROM (WITH {parsed_lines("phase_lines", "trace_id")} SELECT * FROM good)
UNION SELECT {_COLUMNS} FROM ({STREAMING_INGEST_PHASE_FEED})"""

# Rows of one job in one trace are merged, met with those of other jobs in other traces,
# and the overlaps of a pair merged again.
JOB_OVERLAP_BETWEEN_TRACES = f"""WITH r AS (
  SELECT DISTINCT lower(trim(t.cluster)) AS cluster, trace_id, unnest(jobs) AS job, CAST(phase_start AS BIGINT) AS s, CAST(phase_end AS BIGINT) AS e
  FROM ({PHASE_HISTORY}) p JOIN traces t USING (trace_id)
  WHERE jobs <> ['-1'] AND regexp_full_match(phase_start, '[+-]?[0-9]+') AND regexp_full_match(phase_end, '[+-]?[0-9]+')),
m AS (SELECT *, max(e) OVER (PARTITION BY cluster, trace_id, job ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM r WHERE s < e),
n AS (SELECT *, count(CASE WHEN seen IS NULL OR s > seen THEN 1 END) OVER (PARTITION BY cluster, trace_id, job ORDER BY s, e) AS run FROM m),
u AS (SELECT cluster, trace_id, job, min(s) AS s, max(e) AS e FROM n GROUP BY cluster, trace_id, job, run),
o AS (SELECT a.cluster, a.job AS job_a, b.job AS job_b, greatest(a.s, b.s) AS s, least(a.e, b.e) AS e
      FROM u a JOIN u b ON a.cluster = b.cluster AND a.trace_id <> b.trace_id AND a.job < b.job AND a.s < b.e AND b.s < a.e),
w AS (SELECT *, max(e) OVER (PARTITION BY cluster, job_a, job_b ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM o)
SELECT cluster, job_a, job_b, CAST(sum(greatest(e - greatest(s, coalesce(seen, s)), 0)) AS BIGINT) AS overlap_duration
FROM w GROUP BY cluster, job_a, job_b"""

JOB_GROUPS = f"""WITH RECURSIVE r AS (SELECT row_number() OVER () AS row, jobs FROM ({DISTINCT_PHASES}) WHERE jobs <> ['-1']),
l AS MATERIALIZED (SELECT DISTINCT row, unnest(jobs) AS job FROM r),
c AS MATERIALIZED (SELECT job, count(*) AS n FROM l GROUP BY job),
p AS (SELECT a.job AS a, b.job AS b, count(*) AS n FROM l a JOIN l b ON a.row = b.row AND a.job <> b.job GROUP BY ALL),
k AS MATERIALIZED (SELECT a, b FROM p JOIN c x ON x.job = a JOIN c y ON y.job = b WHERE p.n * 2 >= x.n + y.n - p.n),
g AS (SELECT job, job AS other FROM c UNION SELECT g.job, k.b FROM g JOIN k ON g.other = k.a)
SELECT job, min(other) AS group_id, count(*) AS jobs FROM g GROUP BY job"""

JOBS_SQL = {
}
