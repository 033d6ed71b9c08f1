"""Writers for month-partitioned datasets and CSV exports.

Month datasets are written as ``period=yyyy-MM/`` folders with dynamic
partition overwrite, so a run replaces the months it writes and leaves every
other month's files untouched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow.session import work_dir

# CSV dialect used at the edges: quote with ", escape quotes by doubling, keep
# leading and trailing spaces, and read only an unquoted empty field as NULL.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
BYTE_ORDER_MARK = "\ufeff"


def _dynamic(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def _plain(path: str) -> str:
    return re.sub(r"^file:(//)?", "", path)


def ensure_apart(df: DataFrame, dst: str) -> None:
    """Refuse an output folder that holds input files or lies inside a folder holding them,
    so a later run cannot read its own output as input."""
    target = _plain(dst).rstrip("/") + "/"
    for f in df.inputFiles():
        path = _plain(f)
        folder = path.rsplit("/", 1)[0] + "/"
        if path.startswith(target) or target.startswith(folder):
            raise ValueError(f"output {dst} overlaps the input file {f}")


def write_by_month(df: DataFrame, dst: str, fmt: str = "parquet", partition_col: str = "period",
                   one_file_per_month: bool = False, rebalance: bool = True) -> None:
    """Write ``df`` partitioned by month, replacing only the months present.

    Rows are shuffled by month first: small months share a task, and a busy
    month is split over several, so the number of files follows the amount of
    data. Turn ``rebalance`` off for input that is already ordered by month,
    whose tasks hold one or two months each. ``one_file_per_month`` suits small
    outputs such as metrics.
    """
    spark = df.sparkSession
    _dynamic(spark)
    if one_file_per_month:
        staged = df.repartition(partition_col)
    elif rebalance:
        staged = df.hint("rebalance", partition_col)
    else:
        staged = df
    writer = staged.write.mode("overwrite").partitionBy(partition_col)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(dst)
    else:
        writer.format(fmt).save(dst)


# Tables that `written` made: the folder of each, and those of the scope that the code runs in.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame] | None] = ContextVar("working_tables", default=None)


@contextmanager
def working_tables() -> Iterator[None]:
    """Removes the tables that `written` makes within, once the code within has ended.

    For work whose results are stored elsewhere by then, such as a batch of a stream; no
    DataFrame that still has to read those tables may leave it. Scopes can be nested, and
    the function can decorate others.
    """
    made: list[DataFrame] = []
    outer = _scope.set(made)
    try:
        yield
    finally:
        _scope.reset(outer)
        for df in made:
            forget(df)


def written(df: DataFrame, name: str, by: str | None = None, keep: bool = False) -> DataFrame:
    """The same rows, written below the session's shared folder and read again.

    What follows starts from files: a result used twice is computed once, a lost
    executor costs nothing before it, and a job may overwrite folders it has read.
    With ``by``, rows are stored by that column, so a filter on it reads only its part.
    The innermost `working_tables` around the call removes the table, unless it is to ``keep``.
    """
    path = work_dir(df.sparkSession, name)
    writer = df.write.partitionBy(by) if by else df.write
    writer.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    made = _scope.get()
    if made is not None and not keep:
        made.append(table)
    return table


def forget(df: DataFrame) -> None:
    """Removes the table behind ``df`` if `written` made it; any other DataFrame is left alone."""
    path = _folders.pop(df, None)
    if path:
        folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_by_month(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                  periods: list[str] | None = None) -> DataFrame:
    """Read a month-partitioned dataset with an explicit schema; optional month pruning."""
    reader = spark.read.schema(schema)
    df = reader.options(**CSV_OPTIONS, multiLine="true").csv(path) if fmt == "csv" else reader.format(fmt).load(path)
    if periods is not None:
        df = df.where(F.col("period").isin(periods))
    return df


def write_single_csv(df: DataFrame, dst: str, bom: bool = False) -> int:
    """One CSV file with a header (optionally UTF-8 with a byte order mark).

    Returns the number of rows written, counted while writing. Nothing is
    written when there are no rows.
    """
    from pyspark.sql import Observation

    if df.isEmpty():
        return 0
    obs = Observation("rows_written")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if bom:
        first = counted.columns[0]
        counted = counted.withColumnRenamed(first, BYTE_ORDER_MARK + first)
    # One task writes the file; the plan before it stays parallel.
    (counted.repartition(1).write.mode("overwrite").options(**CSV_OPTIONS)
     .option("compression", "none").csv(dst))
    return int(obs.get.get("rows", 0))


def read_single_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv(path)
