"""Intermediate tables are removed once nothing reads them, and stored items keep their versions."""

from __future__ import annotations

import datetime as dt
import os
from tripflow.session import checkpoint_root
from tripflow.sinks.files import forget, working_tables, written

METRIC_ROWS = ("file_key string, line_no bigint, arrived_at timestamp_ntz, station_name string, departure_count string, "
               "return_count string")


def folders(spark) -> set[str]:
    root = checkpoint_root(spark).removeprefix("file:")
    return {name for name in os.listdir(root) if name.startswith("tripflow-")}


def test_tables_belong_to_the_scope_that_made_them(spark):
    before = folders(spark)
    with working_tables():
        inner = written(spark.range(3), "inner")
        result = written(inner.selectExpr("id + 1 AS id"), "result", keep=True)
        assert len(folders(spark) - before) == 2
    assert len(folders(spark) - before) == 1
    assert sorted(r.id for r in result.collect()) == [1, 2, 3]
    forget(spark.range(1))
    forget(result)
    assert folders(spark) == before
