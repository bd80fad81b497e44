"""Audits of the load log stated as SQL over the input tables (DuckDB dialect).

Written independently of the DataFrame code in ``uploads.py``; the tests run
them over the same Parquet tables, registered as views named after the tables.
"""

# A line without its byte-order mark (line 1 only) and one trailing CR.
_CLEAN = """
  regexp_replace(CASE WHEN line_no = 1 AND starts_with(raw, chr(65279)) THEN substr(raw, 2) ELSE raw END,
                 '\\r$', '')
"""

SOURCE_PREFLIGHT_SQL = f"""
WITH l AS (
  SELECT file_id, count_if(trim({_CLEAN}, ' ') <> '') AS lines FROM upload_line GROUP BY 1
)
SELECT f.file_id, f.target,
       CASE WHEN f.byte_size IS NULL THEN 'missing'
            WHEN coalesce(l.lines, 0) = 0 THEN 'empty' ELSE 'present' END AS status,
       CAST(CASE WHEN f.byte_size IS NULL THEN 0 ELSE coalesce(l.lines, 0) END AS BIGINT) AS lines
FROM upload_file f LEFT JOIN l ON f.file_id = l.file_id
"""

FILE_FORMAT_AUDIT_SQL = f"""
WITH l AS (SELECT file_id, line_no, raw, {_CLEAN} AS text FROM upload_line),
first_text AS (
  SELECT file_id, arg_min(text, line_no) AS text FROM l WHERE trim(text, ' ') <> '' GROUP BY 1
)
SELECT l.file_id, f.target, count(*) AS lines,
       coalesce(bool_or(l.line_no = 1 AND starts_with(l.raw, chr(65279))), false) AS has_bom,
       count_if(ends_with(l.raw, chr(13))) AS crlf_lines,
       coalesce(any_value(ft.text) = CASE f.target
            WHEN 'department' THEN 'department_id,department'
            WHEN 'job' THEN 'job_id,job'
            ELSE 'employee_id,name,datetime,department_id,job_id' END, false) AS has_header,
       count_if(trim(l.text, ' ') = '') AS blank_lines,
       count_if(contains(l.raw, '"')) AS quoted_lines
FROM l JOIN upload_file f ON l.file_id = f.file_id
LEFT JOIN first_text ft ON ft.file_id = l.file_id
GROUP BY l.file_id, f.target
"""

LATE_FILES_SQL = """
SELECT f.file_id, f.request_id, f.target,
       min(r.requested_at) AS first_call, f.arrived_at,
       min(r.requested_at) FILTER (WHERE r.requested_at >= f.arrived_at) AS picked_up_at,
       CAST(date_diff('second', min(r.requested_at), f.arrived_at) AS BIGINT) AS delay_seconds
FROM upload_file f JOIN load_request r ON f.request_id = r.request_id
WHERE f.arrived_at IS NOT NULL
GROUP BY f.file_id, f.request_id, f.target, f.arrived_at
HAVING f.arrived_at > min(r.requested_at)
"""

REQUEST_RETRY_AUDIT_SQL = """
SELECT request_id, count(*) AS logged_rows, count(DISTINCT requested_at) AS calls,
       min(requested_at) AS first_at, max(requested_at) AS last_at, count(DISTINCT requested_by) AS callers
FROM load_request GROUP BY 1 HAVING count(*) >= 2
"""

CALLER_ACTIVITY_SQL = """
WITH calls AS (SELECT DISTINCT request_id, requested_at, requested_by FROM load_request),
lines AS (SELECT file_id, count(*) AS n FROM upload_line GROUP BY 1),
per_request AS (
  SELECT f.request_id, count(*) AS files, coalesce(sum(l.n), 0) AS lines,
         count_if(f.byte_size IS NULL) AS missing_files
  FROM upload_file f LEFT JOIN lines l ON f.file_id = l.file_id GROUP BY 1
)
SELECT c.requested_by, CAST(date_trunc('month', c.requested_at) AS DATE) AS month,
       count(*) AS calls,
       CAST(coalesce(sum(p.files), 0) AS BIGINT) AS files,
       CAST(coalesce(sum(p.lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(p.missing_files), 0) AS BIGINT) AS missing_files
FROM calls c LEFT JOIN per_request p ON c.request_id = p.request_id
GROUP BY 1, 2
"""

UPLOAD_VOLUME_BY_DAY_SQL = """
WITH first_call AS (SELECT request_id, min(requested_at) AS t FROM load_request GROUP BY 1),
lines AS (SELECT file_id, count(*) AS n FROM upload_line GROUP BY 1)
SELECT CAST(f.arrived_at AS DATE) AS day, f.target, count(*) AS files,
       CAST(coalesce(sum(l.n), 0) AS BIGINT) AS lines, CAST(sum(f.byte_size) AS BIGINT) AS bytes,
       count_if(f.arrived_at > fc.t) AS late_files
FROM upload_file f LEFT JOIN first_call fc ON f.request_id = fc.request_id
LEFT JOIN lines l ON f.file_id = l.file_id
WHERE f.arrived_at IS NOT NULL
GROUP BY 1, 2
"""

# Class of a hire datetime text: missing, iso (a real instant), impossible or other.
_P = lambda a, b: f"TRY_CAST(substring(datetime, {a}, {b}) AS INTEGER)"
_DAYS = f"""CASE WHEN {_P(6, 2)} IN (1,3,5,7,8,10,12) THEN 31 WHEN {_P(6, 2)} IN (4,6,9,11) THEN 30
     WHEN {_P(6, 2)} = 2 THEN CASE WHEN ({_P(1, 4)} % 4 = 0 AND {_P(1, 4)} % 100 <> 0) OR {_P(1, 4)} % 400 = 0
                                THEN 29 ELSE 28 END END"""
DATETIME_CLASS_SQL = f"""CASE WHEN datetime IS NULL THEN 'missing'
  WHEN regexp_full_match(datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') THEN
    CASE WHEN {_P(6, 2)} BETWEEN 1 AND 12 AND {_P(9, 2)} BETWEEN 1 AND {_DAYS}
              AND {_P(12, 2)} BETWEEN 0 AND 23 AND {_P(15, 2)} BETWEEN 0 AND 59 AND {_P(18, 2)} BETWEEN 0 AND 59
         THEN 'iso' ELSE 'impossible' END
  ELSE 'other' END"""

HIRE_DATETIME_PARSE_SQL = f"""
SELECT employee_id, datetime,
       CASE WHEN q = 'iso' THEN strptime(substring(datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS hired_at,
       CASE WHEN q = 'iso' THEN CAST(strptime(substring(datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') AS DATE) END AS hire_date,
       q AS quality
FROM (SELECT *, {DATETIME_CLASS_SQL} AS q FROM hire_hist)
"""

_PROFILE = """
SELECT '{c}' AS column_name, count(*) AS rows, count_if({c} IS NULL) AS nulls,
       count(DISTINCT {c}) AS distinct_values,
       CAST(min(length(CAST({c} AS VARCHAR))) AS INTEGER) AS min_length,
       CAST(max(length(CAST({c} AS VARCHAR))) AS INTEGER) AS max_length,
       {over} AS over_limit
FROM hire_hist
"""
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _PROFILE.format(c=c, over=over)
    for c, over in (
        ("employee_id", "CAST(0 AS BIGINT)"),
        ("name", "count_if(length(rtrim(name, ' ')) > 50)"),
        ("datetime", "count_if(length(rtrim(datetime, ' ')) > 20)"),
        ("department_id", "CAST(0 AS BIGINT)"),
        ("job_id", "CAST(0 AS BIGINT)"),
    )
)
