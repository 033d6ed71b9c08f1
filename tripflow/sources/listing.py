"""Listing the files of large folders, with a task for each folder.

Spark's own file sources leave empty files out and list everything on the driver. Here the
driver only learns whether there are more folders to look into.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow.sinks.files import written

FOLDERS_PER_TASK = 100
FOUND = "path string, size long, modified_ms long, is_folder boolean"


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Everything directly below each folder. Paths are URIs as Hadoop writes them."""
    for batch in batches:
        for uri in batch.column("path").to_pylist():
            known = uri.replace("s3a://", "s3://", 1)
            if known.startswith("file:/") and not known.startswith("file://"):
                known = "file://" + known.removeprefix("file:")
            # Only the scheme and host matter here; names with special characters aren't encoded in Hadoop's URIs.
            scheme, _, rest = known.partition("://")
            host, _, below = rest.partition("/")
            files, root = fs.FileSystem.from_uri(f"{scheme}://{host}/")
            found = files.get_file_info(fs.FileSelector(f"{root.rstrip('/')}/{below}"))
            yield pa.RecordBatch.from_pydict({
                "path": pa.array([f"{uri.rstrip('/')}/{f.base_name}" for f in found], pa.string()),
                "size": pa.array([f.size or 0 for f in found], pa.int64()),
                "modified_ms": pa.array([(f.mtime_ns or 0) // 1_000_000 for f in found], pa.int64()),
                "is_folder": pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_())})


def list_files(spark: SparkSession, path: str, suffix: str = ".csv") -> DataFrame:
    """Files below ``path`` whose name ends in ``suffix``: file_path, size_bytes, modified_at.

    Empty files are listed, hidden files and folders (names that begin with _ or .) aren't.
    Folders at the same depth are listed together, shared out over the tasks.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString()
    folders, levels = spark.createDataFrame([(root,)], "path string"), []
    while not folders.isEmpty():
        tasks = folders.count() // FOLDERS_PER_TASK + 1
        found = folders.repartition(tasks).mapInArrow(_list_folders, FOUND)
        levels.append(written(found.where(~F.substring_index("path", "/", -1).rlike("^[_.]")), "listing"))
        folders = levels[-1].where("is_folder").select("path")
    files = levels[0]
    for level in levels[1:]:
        files = files.unionByName(level)
    return files.where(~F.col("is_folder") & F.col("path").endswith(suffix)).select(
        F.col("path").alias("file_path"), F.col("size").alias("size_bytes"),
        F.timestamp_millis("modified_ms").cast("timestamp_ntz").alias("modified_at"))
