"""Tables that are written once for each version of their input.

A job that writes a table and returns it read back gives every version of its input
a folder of its own.  So a later run never touches files that an earlier result still
reads, a stop halfway leaves no mixture behind, and a run over unchanged input reuses
what is there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Raise this when a job that keeps its result, or a cleaning step before it, computes something else.
RESULTS_VERSION = 3


def kept_as(settings: object) -> str:
    """A text that changes with a job's settings and with what the library computes."""
    return f"{RESULTS_VERSION}_{settings!r}"


def input_version(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when a file of the tables is added, removed or rewritten.

    Files are listed, not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    listed = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    n_files, total = files.agg(F.count("*"), F.sum(listed)).first()
    return f"{n_files}_{total}"


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether :func:`mark_finished` was called for ``path``."""
    try:
        return not spark.read.schema("finished boolean").parquet(f"{path}/finished").isEmpty()
    except AnalysisException:
        return False


def mark_finished(spark: SparkSession, path: str) -> None:
    """Say that everything under ``path`` is written."""
    spark.createDataFrame([(True,)], "finished boolean").write.mode("overwrite").parquet(f"{path}/finished")


def write_once(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` under ``path`` unless an earlier run finished that, and read it back."""
    spark = table.sparkSession
    if not is_finished(spark, path):
        table.write.mode("overwrite").parquet(f"{path}/rows")
        mark_finished(spark, path)
    return spark.read.parquet(f"{path}/rows")
