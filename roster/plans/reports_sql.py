"""The hiring reports stated as plain SQL over the historical export.

These statements say what each report returns, written independently of the
DataFrame code in ``reports.py``; the tests run them in DuckDB over the same
Parquet tables (registered as views named after the tables) and compare.
"""

# Rows of hire_hist with the department and job names of their ids.
_NAMED = """
  FROM hire_hist e
  LEFT JOIN dept_hist d ON e.department_id = d.department_id
  LEFT JOIN job_hist j ON e.job_id = j.job_id
"""

DEPARTMENTS_ABOVE_MEAN_BY_YEAR_SQL = """
WITH c AS (
  SELECT CAST(substring(datetime, 1, 4) AS INTEGER) AS year, department_id, count(*) AS hired
  FROM hire_hist WHERE regexp_matches(substring(datetime, 1, 4), '^[0-9]{4}$')
  GROUP BY 1, 2
), m AS (
  SELECT year, avg(hired) AS mean_hired FROM c WHERE department_id IS NOT NULL GROUP BY year
)
SELECT c.year, c.department_id, d.department, c.hired, m.mean_hired
FROM c JOIN m ON c.year = m.year LEFT JOIN dept_hist d ON c.department_id = d.department_id
WHERE c.hired > m.mean_hired
"""

HIRES_PER_DEPARTMENT_SQL = """
SELECT e.department_id, d.department, count(*) AS hired
FROM hire_hist e LEFT JOIN dept_hist d ON e.department_id = d.department_id
GROUP BY 1, 2
"""

MEAN_DEPARTMENT_HIRES_SQL = """
SELECT count(*) AS departments, CAST(coalesce(sum(n), 0) AS BIGINT) AS hires, avg(n) AS mean_hired
FROM (SELECT department_id, count(*) AS n FROM hire_hist
      WHERE substring(datetime, 1, 4) = '2021' AND department_id IS NOT NULL
      GROUP BY department_id)
"""

HIRES_BY_MONTH_SQL = """
SELECT e.department_id, d.department,
       CASE WHEN regexp_matches(substring(e.datetime, 6, 2), '^(0[1-9]|1[0-2])$')
            THEN CAST(substring(e.datetime, 6, 2) AS INTEGER) END AS month,
       count(*) AS hires
FROM hire_hist e LEFT JOIN dept_hist d ON e.department_id = d.department_id
WHERE substring(e.datetime, 1, 4) = '2021'
GROUP BY 1, 2, 3
"""

HIRE_ROLLUP_DEPARTMENT_JOB_SQL = f"""
SELECT CAST(2 - grouping(d.department) - grouping(j.job) AS INTEGER) AS level,
       d.department, j.job, count(*) AS hires
{_NAMED}
WHERE substring(e.datetime, 1, 4) = '2021'
GROUP BY ROLLUP (d.department, j.job)
"""

TOP_JOBS_PER_DEPARTMENT_SQL = """
WITH c AS (
  SELECT department_id, job_id, count(*) AS hires FROM hire_hist
  WHERE substring(datetime, 1, 4) = '2021' AND department_id IS NOT NULL AND job_id IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT c.*, CAST(1 + (SELECT count(*) FROM c c2 WHERE c2.department_id = c.department_id
                                              AND c2.hires > c.hires) AS INTEGER) AS rank
  FROM c
)
SELECT r.department_id, d.department, r.job_id, j.job, r.hires, r.rank
FROM r LEFT JOIN dept_hist d ON r.department_id = d.department_id
       LEFT JOIN job_hist j ON r.job_id = j.job_id
WHERE r.rank <= 3
"""

DEPARTMENT_HIRE_SHARE_SQL = """
WITH c AS (
  SELECT department_id, count(*) AS hires FROM hire_hist
  WHERE substring(datetime, 1, 4) = '2021' GROUP BY 1
)
SELECT c.department_id, d.department, c.hires,
       c.hires / (SELECT sum(hires) FROM c) AS share,
       CAST(1 + (SELECT count(*) FROM c c2 WHERE c2.hires > c.hires) AS INTEGER) AS rank
FROM c LEFT JOIN dept_hist d ON c.department_id = d.department_id
"""

YEARLY_HIRE_GROWTH_SQL = """
WITH c AS (
  SELECT department_id, CAST(substring(datetime, 1, 4) AS INTEGER) AS year, count(*) AS hires
  FROM hire_hist WHERE regexp_matches(substring(datetime, 1, 4), '^[0-9]{4}$')
  GROUP BY 1, 2
), span AS (
  SELECT department_id, min(year) AS lo, max(year) AS hi FROM c GROUP BY 1
), grid AS (
  SELECT s.department_id, CAST(y.year AS INTEGER) AS year
  FROM span s, LATERAL (SELECT unnest(range(s.lo, s.hi + 1)) AS year) y
), f AS (
  SELECT g.department_id, g.year, CAST(coalesce(c.hires, 0) AS BIGINT) AS hires
  FROM grid g LEFT JOIN c ON g.department_id IS NOT DISTINCT FROM c.department_id AND g.year = c.year
)
SELECT f.department_id, f.year, f.hires, p.hires AS prev_hires,
       CASE WHEN p.hires <> 0 THEN (f.hires - p.hires) / p.hires END AS growth
FROM f LEFT JOIN f p ON p.department_id IS NOT DISTINCT FROM f.department_id AND p.year = f.year - 1
"""

CUMULATIVE_HIRES_BY_MONTH_SQL = """
WITH c AS (
  SELECT department_id, CAST(substring(datetime, 1, 7) || '-01' AS DATE) AS month, count(*) AS hires
  FROM hire_hist WHERE regexp_matches(substring(datetime, 1, 7), '^[0-9]{4}-(0[1-9]|1[0-2])$')
  GROUP BY 1, 2
)
SELECT a.department_id, a.month, a.hires,
       (SELECT CAST(sum(b.hires) AS BIGINT) FROM c b
        WHERE b.department_id IS NOT DISTINCT FROM a.department_id AND b.month <= a.month) AS cumulative
FROM c a
"""

QUARTER_OVER_QUARTER_CHANGE_SQL = f"""
WITH hires AS (SELECT d.department, j.job, (TRY_CAST(substring(e.datetime, 6, 2) AS INTEGER) + 2) // 3 AS quarter
               {_NAMED} WHERE e.datetime LIKE '2021%'),
     r AS (SELECT department, job, count(*) FILTER (quarter = 1) AS q1, count(*) FILTER (quarter = 2) AS q2, count(*) FILTER (quarter = 3) AS q3, count(*) FILTER (quarter = 4) AS q4 FROM hires GROUP BY ALL),
s AS (
  SELECT department, job, 1 AS quarter, q1 AS hires, NULL::BIGINT AS change FROM r
  UNION ALL SELECT department, job, 2, q2, q2 - q1 FROM r
  UNION ALL SELECT department, job, 3, q3, q3 - q2 FROM r
  UNION ALL SELECT department, job, 4, q4, q4 - q3 FROM r
)
SELECT department, job, CAST(quarter AS INTEGER) AS quarter, hires, change FROM s
"""

HIRES_BY_YEAR_PIVOT_SQL = "SELECT ids.department_id, d.department, " + ", ".join(
    f"CAST(sum(CASE WHEN substring(e.datetime, 1, 4) = '{y}' THEN 1 ELSE 0 END) AS BIGINT) AS y{y}" for y in range(2015, 2025)
) + """,
       CAST(count_if(e.employee_id IS NOT NULL AND (e.datetime IS NULL OR substring(e.datetime, 1, 4)
            NOT IN ('2015','2016','2017','2018','2019','2020','2021','2022','2023','2024'))) AS BIGINT)
            AS other_years
FROM (SELECT department_id FROM dept_hist UNION SELECT department_id FROM hire_hist) ids
LEFT JOIN hire_hist e ON e.department_id IS NOT DISTINCT FROM ids.department_id
LEFT JOIN dept_hist d ON d.department_id = ids.department_id
GROUP BY 1, 2
"""

DEPARTMENT_JOB_COVERAGE_SQL = """
WITH p AS (
  SELECT department_id, job_id, count(*) AS n FROM hire_hist
  WHERE department_id IS NOT NULL GROUP BY 1, 2
), top AS (
  SELECT department_id, arg_max(job_id, n * 1000000000 - job_id) AS top_job_id,
         max(n) AS top_n, sum(n) AS with_job
  FROM p WHERE job_id IS NOT NULL GROUP BY 1
), agg AS (
  SELECT department_id, CAST(sum(n) AS BIGINT) AS rows, count(job_id) AS jobs FROM p GROUP BY 1
)
SELECT agg.department_id, agg.rows, agg.jobs, top.top_job_id, j.job AS top_job,
       top.top_n / top.with_job AS top_share
FROM agg LEFT JOIN top ON agg.department_id = top.department_id
LEFT JOIN job_hist j ON j.job_id = top.top_job_id
"""

UNASSIGNED_HIRES_SQL = """
SELECT CASE WHEN regexp_matches(substring(datetime, 1, 4), '^[0-9]{4}$')
            THEN CAST(substring(datetime, 1, 4) AS INTEGER) END AS year,
       count(*) AS rows,
       count_if(department_id IS NULL) AS no_department,
       count_if(job_id IS NULL) AS no_job,
       count_if(department_id IS NULL AND job_id IS NULL) AS neither
FROM hire_hist GROUP BY 1
"""

ORPHAN_SUMMARY_SQL = """
SELECT 'department_id' AS column_name, department_id AS id, count(*) AS rows FROM hire_hist
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM dept_hist)
GROUP BY 2
UNION ALL
SELECT 'job_id', job_id, count(*) FROM hire_hist
WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM job_hist)
GROUP BY 2
"""

SHARED_NAME_IDS_SQL = """
WITH n AS (
  SELECT 'department' AS target, department_id AS id, department AS name FROM dept_hist
  UNION ALL SELECT 'job', job_id, job FROM job_hist
), g AS (
  SELECT target, name, list_sort(list(id)) AS ids, CAST(count(*) AS INTEGER) AS n_ids
  FROM n GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT g.target, g.name, g.ids, g.n_ids,
       CAST((SELECT count(*) FROM n WHERE n.target = g.target AND n.name <> g.name
             AND lower(trim(n.name)) = lower(trim(g.name))) AS INTEGER) AS loose_matches
FROM g
"""
