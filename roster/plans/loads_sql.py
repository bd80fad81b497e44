"""The full load's stored employee table stated as SQL (DuckDB dialect)."""

# Every check of the full load, each a scalar that is true when it passes.
_DIMENSIONS_PASS = """
  (SELECT count(*) = count(DISTINCT department_id) AND count_if(department_id IS NULL) = 0
          AND count_if(department IS NULL) = 0 AND count_if(length(rtrim(department, ' ')) > 50) = 0
   FROM dept_hist)
  AND
  (SELECT count(*) = count(DISTINCT job_id) AND count_if(job_id IS NULL) = 0
          AND count_if(job IS NULL) = 0 AND count_if(length(rtrim(job, ' ')) > 50) = 0
   FROM job_hist)
"""
_EMPLOYEES_PASS = """
  (SELECT count(*) = count(DISTINCT employee_id) AND count_if(employee_id IS NULL) = 0
          AND count_if(length(rtrim(name, ' ')) > 50) = 0 AND count_if(length(rtrim(datetime, ' ')) > 20) = 0
   FROM hire_hist)
  AND NOT EXISTS (SELECT 1 FROM hire_hist e WHERE e.department_id IS NOT NULL
                  AND e.department_id NOT IN (SELECT department_id FROM dept_hist))
  AND NOT EXISTS (SELECT 1 FROM hire_hist e WHERE e.job_id IS NOT NULL
                  AND e.job_id NOT IN (SELECT job_id FROM job_hist))
"""

FULL_LOAD_SQL = f"""
SELECT employee_id, name, datetime, department_id, job_id FROM hire_hist
WHERE {_DIMENSIONS_PASS} AND {_EMPLOYEES_PASS}
"""

# All three inputs must pass; with the same checks the stored employees match.
FULL_LOAD_ALL_OR_NOTHING_SQL = FULL_LOAD_SQL
