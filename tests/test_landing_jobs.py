"""Landed-file jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import TABLES, data_root
from tripflow.plans import landing_jobs as J

CASES = [
    ("list_landed_csv_files", J.list_landed_csv_files, J.LIST_LANDED_CSV_FILES_SQL),
    ("earliest_landed_file", J.earliest_landed_file, J.EARLIEST_LANDED_FILE_SQL),
    ("landed_file_headers", J.landed_file_headers, J.LANDED_FILE_HEADERS_SQL),
    ("unreadable_landed_files", J.unreadable_landed_files, J.UNREADABLE_LANDED_FILES_SQL),
    ("split_landed_files_by_month", J.split_landed_files_by_month, J.SPLIT_LANDED_FILES_BY_MONTH_SQL),
    ("landed_file_audit", J.landed_file_audit, J.LANDED_FILE_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql):
    root = data_root(scale)
    actual = job(spark, root).toPandas()
    expected = duckdb_result(root, sql, TABLES)
    assert_same_rows(actual, expected)
