"""Reference SQL (DuckDB dialect) for the analyses, used to test the Spark plans.

Each constant states, in plain SQL over the tables registered as views under
their own names, what one analysis returns. The SQL favours clarity over
speed: quantiles sort whole lists and global totals use window functions.
"""

from __future__ import annotations

# Good lines of phase_lines as typed phases: one trailing CR dropped, header
# lines (first field 'start') skipped, bad lines (blank, fewer than seven
# fields, non-decimal duration, non-integer counts) left out, lists split on
# ',' with trailing empty items dropped.
def parsed_lines(source: str, ids: str) -> str:
    """CTEs ``classified`` (every row, with ``reason``) and ``good`` (typed
    phases, ``ids`` first) over the rows of ``source`` with a ``line`` column."""
    return _PARSED_TEMPLATE.replace("{source}", source).replace("{ids}", ids)


_PARSED_TEMPLATE = r"""
raw AS (
  SELECT *,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM {source}
), split_lines AS (
  SELECT *, string_split(t, ';') AS fs FROM raw
), typed AS (
  SELECT *,
         split_part(t, ';', 1) = 'start' AS is_header,
         t = '' AS is_blank,
         len(fs) < 7 AS is_short,
         NOT coalesce(regexp_full_match(fs[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false) AS bad_duration,
         NOT (coalesce(regexp_full_match(fs[5], '[+-]?[0-9]+'), false)
              AND coalesce(regexp_full_match(fs[7], '[+-]?[0-9]+'), false)
              AND TRY_CAST(fs[5] AS INTEGER) IS NOT NULL
              AND TRY_CAST(fs[7] AS INTEGER) IS NOT NULL) AS bad_count
  FROM split_lines
), classified AS (
  SELECT *,
         CASE WHEN is_header THEN NULL
              WHEN is_blank THEN 'blank'
              WHEN is_short THEN 'short'
              WHEN bad_duration THEN 'duration'
              WHEN bad_count THEN 'count' END AS reason
  FROM typed
), good AS (
  SELECT {ids},
         fs[1] AS phase_start, fs[2] AS phase_end,
         CAST(fs[3] AS DOUBLE) AS duration,
         CASE WHEN regexp_replace(fs[4], ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(fs[4], ',+$', ''), ',') END AS patterns,
         CAST(fs[5] AS INTEGER) AS npatterns,
         CASE WHEN regexp_replace(fs[6], ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(fs[6], ',+$', ''), ',') END AS jobs,
         CAST(fs[7] AS INTEGER) AS njobs
  FROM classified
  WHERE NOT is_header AND reason IS NULL
)"""

PARSED_PHASE_LINES = parsed_lines("phase_lines", "trace_id, file_name, line_no")

PARSE_PHASE_LINES = f"WITH {PARSED_PHASE_LINES}\nSELECT * FROM good"

BAD_LINE_REPORT = f"""WITH {PARSED_PHASE_LINES}
SELECT trace_id, file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL"""


def _stats(source: str, values: str, by: str = "") -> str:
    """Distribution SQL over ``values`` (a SELECT giving column x and ``by``)."""
    keys = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else "HAVING count(*) > 0"
    q = ", ".join(
        f"list_sort(list(x))[CAST(floor(count(*) * {p}::DOUBLE) AS BIGINT) + 1] AS {name}"
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))
    )
    return f"""WITH {source}, v AS ({values})
SELECT {keys}count(*) AS n, avg(x) AS mean, min(x) AS min, max(x) AS max, {q}
FROM v WHERE isfinite(x) {group}"""


def _histogram(source: str, values: str, k: int = 5, by: str = "") -> str:
    """Equal-width histogram SQL over ``values`` (column x, optional key ``by``)."""
    keys = f"{by}, " if by else ""
    bkeys = f"b.{by}, " if by else ""
    join_b = f"ON v.{by} = b.{by}" if by else "ON true"
    join_c = f"AND g.{by} = c.{by}" if by else ""
    return f"""WITH {source}, v AS (SELECT * FROM ({values}) WHERE isfinite(x)),
b AS (SELECT {keys}min(x) AS lo, max(x) AS hi FROM v {"GROUP BY " + by if by else "HAVING count(*) > 0"}),
g AS (SELECT {bkeys}lo, hi, r.i FROM b CROSS JOIN range(0, {k}) r(i) WHERE hi > lo OR r.i = 0),
c AS (SELECT {"v." + by + ", " if by else ""}CASE WHEN hi > lo THEN least(CAST(floor((x - lo) / (hi - lo) * {k}) AS BIGINT), {k - 1}) ELSE 0 END AS i,
             count(*) AS n
      FROM v JOIN b {join_b} GROUP BY ALL)
SELECT {"g." + by + ", " if by else ""}CAST(g.i AS INTEGER) AS bucket,
       CASE WHEN hi > lo THEN lo + (g.i * (hi - lo)) / {k} ELSE lo END AS lower,
       CASE WHEN hi > lo AND g.i < {k - 1} THEN lo + ((g.i + 1) * (hi - lo)) / {k} ELSE hi END AS upper,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.i = c.i {join_c}"""


_ACTIVE = "SELECT duration AS x FROM good WHERE jobs <> ['-1']"
_IDLE = "SELECT duration AS x FROM good WHERE jobs = ['-1']"
_PATTERN_COUNT = "SELECT CAST(npatterns AS DOUBLE) AS x FROM good WHERE jobs <> ['-1']"
_JOB_COUNT = "SELECT CAST(njobs AS DOUBLE) AS x FROM good WHERE jobs <> ['-1']"
_ALONE = """SELECT CAST(array_to_string(patterns, ',') AS INTEGER) AS pattern, duration AS x FROM good
WHERE npatterns = 1 AND patterns <> ['-1'] AND regexp_full_match(array_to_string(patterns, ','), '[+-]?[0-9]+')
  AND TRY_CAST(array_to_string(patterns, ',') AS INTEGER) IS NOT NULL"""
_JOB_MEMBERS = """SELECT unnest(CASE WHEN njobs = 1 THEN [array_to_string(jobs, ',')] ELSE jobs END) AS job, duration
FROM good WHERE patterns <> ['-1']"""
_JOB_TOTALS = f"SELECT job, sum(duration) AS x FROM ({_JOB_MEMBERS}) GROUP BY job"

ACTIVE_DURATION_STATS = _stats(PARSED_PHASE_LINES, _ACTIVE)
ACTIVE_DURATION_HISTOGRAM = _histogram(PARSED_PHASE_LINES, _ACTIVE)
IDLE_DURATION_STATS = _stats(PARSED_PHASE_LINES, _IDLE)
IDLE_DURATION_HISTOGRAM = _histogram(PARSED_PHASE_LINES, _IDLE)
PATTERN_COUNT_STATS = _stats(PARSED_PHASE_LINES, _PATTERN_COUNT)
PATTERN_COUNT_HISTOGRAM = _histogram(PARSED_PHASE_LINES, _PATTERN_COUNT)
JOB_COUNT_STATS = _stats(PARSED_PHASE_LINES, _JOB_COUNT)
JOB_COUNT_HISTOGRAM = _histogram(PARSED_PHASE_LINES, _JOB_COUNT)
SINGLE_PATTERN_DURATION_STATS = _stats(PARSED_PHASE_LINES, _ALONE, by="pattern")
SINGLE_PATTERN_DURATION_HISTOGRAM = _histogram(PARSED_PHASE_LINES, _ALONE, by="pattern")
JOB_TOTAL_DURATION_STATS = _stats(PARSED_PHASE_LINES, _JOB_TOTALS)
JOB_TOTAL_DURATION_HISTOGRAM = _histogram(PARSED_PHASE_LINES, _JOB_TOTALS)

TOP_JOBS = f"""WITH {PARSED_PHASE_LINES}, t AS ({_JOB_TOTALS})
SELECT CAST(row_number() OVER (ORDER BY x DESC, job) AS INTEGER) AS rank, job, x AS total_duration
FROM t ORDER BY x DESC, job LIMIT 10"""

TOTAL_IDLE_DURATION = f"""WITH {PARSED_PHASE_LINES}
SELECT coalesce(sum(duration), 0.0) AS total_duration FROM good WHERE jobs = ['-1']"""


def _share(source: str, members: str) -> str:
    return f"""WITH {source}, m AS ({members}), t AS (SELECT pattern, sum(duration) AS total_duration FROM m GROUP BY pattern)
SELECT pattern, total_duration,
       CASE WHEN sum(total_duration) OVER () = 0 THEN NULL
            ELSE total_duration / sum(total_duration) OVER () * 100 END AS pct
FROM t"""


_SINGLE_MEMBERS = "SELECT array_to_string(patterns, ',') AS pattern, duration FROM good WHERE npatterns = 1"
_MULTI_MEMBERS = "SELECT unnest(patterns) AS pattern, duration FROM good WHERE npatterns NOT IN (0, 1)"
_ANY_MEMBERS = """SELECT unnest(CASE WHEN npatterns = 1 THEN [array_to_string(patterns, ',')] ELSE patterns END) AS pattern,
       duration FROM good WHERE npatterns <> 0"""

SINGLE_PATTERN_SHARE = _share(PARSED_PHASE_LINES, _SINGLE_MEMBERS)
MULTI_PATTERN_SHARE = _share(PARSED_PHASE_LINES, _MULTI_MEMBERS)

TOP_PATTERNS = f"""WITH s AS ({_share(PARSED_PHASE_LINES, _ANY_MEMBERS)}),
d AS (SELECT pct, min(pattern) AS pattern FROM s GROUP BY pct),
k AS (SELECT d.pct, d.pattern, s.total_duration FROM d JOIN s ON s.pattern = d.pattern)
SELECT CAST(row_number() OVER (ORDER BY pct DESC NULLS LAST, pattern) AS INTEGER) AS rank, pattern, total_duration, pct
FROM k ORDER BY pct DESC NULLS LAST, pattern LIMIT 10"""

PATTERN_TIME_SLOTS = f"""WITH {PARSED_PHASE_LINES}
SELECT phase_start, phase_end FROM good
WHERE npatterns >= 4 AND list_contains(patterns, '1') AND list_contains(patterns, '2')
  AND list_contains(patterns, '3') AND list_contains(patterns, '4')"""

PATTERN_TIME_SLOTS_TEXT = f"""SELECT 'Plage horaire : ' || phase_start || ' - ' || phase_end AS line
FROM ({PATTERN_TIME_SLOTS})"""

# Reference SQL per analysis name.
TRACE_REPORT_SQL = {
    "active_duration_stats": ACTIVE_DURATION_STATS,
    "active_duration_histogram": ACTIVE_DURATION_HISTOGRAM,
    "idle_duration_stats": IDLE_DURATION_STATS,
    "idle_duration_histogram": IDLE_DURATION_HISTOGRAM,
    "pattern_count_stats": PATTERN_COUNT_STATS,
    "pattern_count_histogram": PATTERN_COUNT_HISTOGRAM,
    "job_count_stats": JOB_COUNT_STATS,
    "job_count_histogram": JOB_COUNT_HISTOGRAM,
    "single_pattern_duration_stats": SINGLE_PATTERN_DURATION_STATS,
    "single_pattern_duration_histogram": SINGLE_PATTERN_DURATION_HISTOGRAM,
    "job_total_duration_stats": JOB_TOTAL_DURATION_STATS,
    "job_total_duration_histogram": JOB_TOTAL_DURATION_HISTOGRAM,
    "top_jobs": TOP_JOBS,
    "total_idle_duration": TOTAL_IDLE_DURATION,
    "single_pattern_share": SINGLE_PATTERN_SHARE,
    "multi_pattern_share": MULTI_PATTERN_SHARE,
    "top_patterns": TOP_PATTERNS,
    "pattern_time_slots": PATTERN_TIME_SLOTS,
    "pattern_time_slots_text": PATTERN_TIME_SLOTS_TEXT,
}

# Per trace file: all rows, headers, bad lines, phases, idle phases and rows
# repeating a line number beyond the first.
INGEST_FILE_AUDIT = f"""WITH {PARSED_PHASE_LINES},
k AS (SELECT trace_id, file_name, line_no,
             CASE WHEN is_header THEN 'header' WHEN reason IS NOT NULL THEN 'bad' ELSE 'phase' END AS kind,
             CASE WHEN regexp_replace(fs[6], ',+$', '') = '-1' THEN 1 ELSE 0 END AS idle
      FROM classified)
SELECT trace_id, file_name, count(*) AS lines,
       sum(CASE WHEN kind = 'header' THEN 1 ELSE 0 END) AS headers,
       sum(CASE WHEN kind = 'bad' THEN 1 ELSE 0 END) AS bad,
       sum(CASE WHEN kind = 'phase' THEN 1 ELSE 0 END) AS phases,
       sum(CASE WHEN kind = 'phase' AND idle = 1 THEN 1 ELSE 0 END) AS idle,
       count(*) - count(DISTINCT line_no) AS repeated
FROM k GROUP BY trace_id, file_name"""

# The typed table after loading every line identity (file_name, line_no) once.
IDEMPOTENT_PHASE_LOAD = f"""WITH {parsed_lines(
    "(SELECT * FROM phase_lines QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1)",
    "trace_id, file_name, line_no")}
SELECT * FROM good"""
