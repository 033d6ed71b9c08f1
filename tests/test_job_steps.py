"""Side effects the jobs promise: idempotent upserts, untouched months, no empty files, clear errors."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripflow.operators import trips
from tripflow.plans import trip_jobs
from tripflow.sinks.files import write_by_month
from tripflow.sources.tables import read_table


def test_month_rewrite_leaves_other_months_files_untouched(spark):
    root = data_root("sf0.01")
    dst = tempfile.mkdtemp(prefix="months-") + "/monthly"
    raw = read_table(spark, root, "bike_trips")
    trip_jobs.split_by_month(raw.where(F.col("loaded_at") < F.lit("2020-01-01").cast("timestamp_ntz")), dst)
    before = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{dst}/period=*/*.parquet")}
    chosen = ["2019-09", "2019-10"]
    write_by_month(trips.valid_trips(raw).where(F.col("period").isin(chosen)), dst)
    after = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{dst}/period=*/*.parquet")}
    others = {p: t for p, t in before.items() if not any(f"period={c}/" in p for c in chosen)}
    assert others and all(after.get(p) == t for p, t in others.items())
    assert not any(p in after for p in before if any(f"period={c}/" in p for c in chosen))


def test_missing_departure_column_is_named(spark):
    df = spark.createDataFrame([("x",)], "start string")
    with pytest.raises(trips.MissingColumnError, match="departure"):
        trip_jobs.split_by_month(df, tempfile.mkdtemp(prefix="split-"))


def test_output_inside_input_is_refused(spark):
    src = tempfile.mkdtemp(prefix="input-")
    spark.createDataFrame([("2020-05-01 08:00:00",)], "departure string").write.mode("overwrite").parquet(src + "/t")
    with pytest.raises(ValueError, match="overlaps"):
        trip_jobs.split_by_month(spark.read.parquet(src + "/t"), src + "/t/out")
