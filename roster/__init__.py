"""roster: loading, validating and reporting on hiring data with Spark.

The library keeps three stored tables (department, job, employee), fills them
from a historical export, applies logged load calls as validated upserts, and
answers reporting and audit questions over them. Every job is expressed with
the DataFrame API so that Catalyst plans it and executors run it; no data
passes through the Spark driver beyond small metadata.
"""

__all__ = ["specs", "session"]
