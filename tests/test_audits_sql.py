"""Upload audits, datetime parsing, profiles and the full load against SQL in DuckDB."""

from __future__ import annotations

import pytest

from roster.plans import load_queries as LQ
from roster.plans import loads_sql as LS
from roster.plans import upload_queries as UQ
from roster.plans import uploads_sql as S
from tests.conftest import assert_same_rows, duck, folder, rows_of_duck, rows_of_spark

CASES = [
    ("source_preflight", UQ.source_preflight, S.SOURCE_PREFLIGHT_SQL),
    ("file_format_audit", UQ.file_format_audit, S.FILE_FORMAT_AUDIT_SQL),
    ("late_files", UQ.late_files, S.LATE_FILES_SQL),
    ("request_retry_audit", UQ.request_retry_audit, S.REQUEST_RETRY_AUDIT_SQL),
    ("caller_activity", UQ.caller_activity, S.CALLER_ACTIVITY_SQL),
    ("upload_volume_by_day", UQ.upload_volume_by_day, S.UPLOAD_VOLUME_BY_DAY_SQL),
    ("hire_datetime_parse", UQ.hire_datetime_parse, S.HIRE_DATETIME_PARSE_SQL),
    ("column_profile", UQ.column_profile, S.COLUMN_PROFILE_SQL),
    ("full_load", LQ.full_load, LS.FULL_LOAD_SQL),
    ("full_load_all_or_nothing", LQ.full_load_all_or_nothing, LS.FULL_LOAD_ALL_OR_NOTHING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_audit_matches_sql(spark, scale, name, query, sql):
    path = folder(scale)
    assert_same_rows(rows_of_spark(query(spark, path)), rows_of_duck(duck(path), sql))
