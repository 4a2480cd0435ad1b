"""Listing of every file below a root, at any depth, as a DataFrame.

Spark's own file index drops names starting with '_' or '.' and zero-byte
files; an image catalog must see all of them.  The tree is listed level by level
instead: each folder is a row, executors list what lies directly in it through
Arrow's file-system layer (local, HDFS, S3, GCS, ...), and the folders found are
the rows of the next level.  Only the root's name comes from the driver, and no
file content is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from agrolake.session import run_dir

ENTRY_SCHEMA = "file_path string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz"
#: Entries handed to Spark at a time, so that a folder of any size leaves the task in pieces.
CHUNK = 10_000


def _entries(root: str):
    """A task that lists folders, given below ``root``; paths keep the root's spelling."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, top = pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)
        top = top.rstrip("/")
        for batch in batches:
            for folder in batch["file_path"]:
                found = fs.get_file_info(pafs.FileSelector(top + folder[len(root):]))
                for start in range(0, len(found), CHUNK):
                    yield pd.DataFrame(
                        [(root + i.path[len(top):], i.type == pafs.FileType.Directory, i.size or 0,
                          i.mtime.replace(tzinfo=None) if i.mtime else None) for i in found[start:start + CHUNK]],
                        columns=["file_path", "is_folder", "size_bytes", "modified_at"])
    return run


def list_files(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Every file below ``root`` with its size and modification time.

    Paths keep the root's spelling, so root-relative paths are a plain suffix.
    ``partitions`` bounds how many folders are listed at once (default: the
    session's default parallelism).
    """
    root = root.rstrip("/")
    tasks = partitions or spark.sparkContext.defaultParallelism
    levels, base = [], run_dir(spark, "file_listing")
    folders = spark.createDataFrame([(root,)], "file_path string")
    while not levels or not folders.isEmpty():
        levels.append(f"{base}/{len(levels)}")
        folders.repartition(tasks, "file_path").mapInPandas(_entries(root), ENTRY_SCHEMA).write.parquet(levels[-1])
        folders = spark.read.schema(ENTRY_SCHEMA).parquet(levels[-1]).filter("is_folder").select("file_path")
    return spark.read.schema(ENTRY_SCHEMA).parquet(*levels).filter("not is_folder").drop("is_folder")
