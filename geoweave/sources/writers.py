"""Stored outputs: cluster tables, case files, results and completion markers."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.session import store_dir

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, if it exists."""
    fs, p = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """A stored table counts as present only when its write completed."""
    return exists(spark, path.rstrip("/") + "/" + SUCCESS)


def scope(spark: SparkSession, store: str | None, root: str) -> str:
    """Store folder for outputs derived from the tables under ``root``.

    Outputs of different inputs never mix: each input folder gets its own
    sub-folder, named by a digest of its path.
    """
    base = store.rstrip("/") if store else store_dir(spark)
    return f"{base}/{hashlib.sha1(root.rstrip('/').encode('utf-8')).hexdigest()[:16]}"


def cluster_table_path(spark: SparkSession, store: str | None, root: str) -> str:
    return scope(spark, store, root) + "/clusters"


def report_path(spark: SparkSession, store: str | None, root: str) -> str:
    """A new folder for one run's cluster reports."""
    return scope(spark, store, root) + f"/cluster_reports/{uuid.uuid4().hex}"


def case_file_path(spark: SparkSession, store: str | None, name: str, root: str) -> str:
    """Where a case or result file that runs add to is kept."""
    return scope(spark, store, root) + f"/cases/{name}"


def new_case_file_path(spark: SparkSession, store: str | None, name: str, root: str) -> str:
    """Where a case file that each run writes anew goes."""
    return case_file_path(spark, store, name, root) + f"/{uuid.uuid4().hex}"


#: Stands for null in case files, so that an empty text stays one.
NULL_MARK = "\\N"


def write_cases(df: DataFrame, path: str, append: bool = False) -> None:
    """Write a case or result file as CSV; text is quoted so it reads back unchanged.

    New results start with a header line; those appended to existing ones have none.
    """
    (df.write.mode("append" if append else "errorifexists")
     .option("header", str(not append).lower()).option("quoteAll", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", NULL_MARK).option("encoding", "UTF-8").csv(path))


def read_cases(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a case or result file; header lines, wherever they stand, are left out."""
    fields = T.StructType.fromDDL(schema).fields
    text = (spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in fields]))
            .option("header", "false").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", NULL_MARK).option("multiLine", "true").option("encoding", "UTF-8").csv(path))
    is_header = F.lit(True)
    for f in fields:
        is_header = is_header & F.col(f.name).eqNullSafe(F.lit(f.name))
    return text.where(~is_header).select([F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
