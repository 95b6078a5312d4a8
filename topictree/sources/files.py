"""Readers for delivered file rows and for plain-text folders.

A file table has one row per delivered version of a file: ``file_id``, ``uri``,
``archive_id``, ``content``, ``byte_len``, ``modified_at`` and ``ingested_at``.
Rows that share a ``file_id`` are repeated deliveries of the same version, and
a ``uri`` may carry several versions.  The functions here turn such a table
into the document tables the rest of the library works on.
"""

from __future__ import annotations

import bz2
import gzip
import zlib
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictree.functions.paths import is_hidden

FILE_COLUMNS = ["uri", "file_id", "archive_id", "content", "byte_len", "modified_at", "ingested_at"]
FOLDER_SPLIT_BYTES = 64 * 1024 * 1024
# A split may hold this many times its share of the rows before a table is dealt out anew.
MOST_OF_A_SPLIT = 3
# Into how many parts each split is then dealt; cleaned texts and their tokens take more memory than the file.
SPREAD_SPLITS = 4


def table_path(folder: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a table over all cores that arrived in too few splits, or with its rows in few of them.

    A table that the scan splits evenly is returned untouched, so it costs no shuffle.
    Files are split by bytes, but a row group is read whole by one task: a large file
    with one row group has many splits and all its rows in one of them.  Counting the
    rows of each split reads no column.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < parallelism:
        return df.repartition(parallelism)
    rows = df.groupBy(F.spark_partition_id()).count()
    largest, total = rows.agg(F.max("count"), F.sum("count")).first()
    if not total or largest * splits <= MOST_OF_A_SPLIT * total:
        return df
    # Dealt by row number: whole rows need no sort for that, and copies of a file do not meet.
    return df.repartition(SPREAD_SPLITS * splits, F.monotonically_increasing_id())


def stop_word_list(stop_words: DataFrame, lang: str = "en") -> list[str]:
    """The stop words of one language.

    The table is a fixed dictionary of a few hundred words, so it is read once to
    the driver and shipped inside the filter expression.
    """
    rows = stop_words.where(F.col("lang") == lang).select("word").distinct().collect()
    return sorted(r.word for r in rows if r.word is not None)


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per ``file_id``: a repeated delivery counts once."""
    return files.dropDuplicates(["file_id"])


def version_order() -> Column:
    """Ordering of a uri's versions: latest modified_at (null oldest), then
    latest ingested_at, then largest file_id."""
    return F.struct(
        F.col("modified_at").isNotNull().alias("has_modified"),
        F.col("modified_at"),
        F.col("ingested_at"),
        F.col("file_id"),
    )


def latest_versions(files: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per uri: the newest version, chosen by :func:`version_order`.

    ``max_by`` runs a partial aggregation before the shuffle, so a uri's repeated
    deliveries and older versions collapse map-side.
    """
    cols = [c for c in FILE_COLUMNS + (extra or []) if c != "uri" and c in files.columns]
    latest = files.groupBy("uri").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), version_order()).alias("v")
    )
    return latest.select("uri", *[F.col(f"v.{c}").alias(c) for c in cols])


def read_text_corpus(files: DataFrame) -> DataFrame:
    """Read a file table the way a folder reader reads a directory.

    One row per uri whose file name does not start with '_' or '.', holding the
    newest version.  ``doc_id`` is the uri as stored; null content reads as ''
    and empty files stay as rows.  The hidden-name filter runs before the
    shuffle, on the uri alone.
    """
    visible = files.where(~is_hidden("uri"))
    latest = latest_versions(visible.select(*FILE_COLUMNS))
    return latest.select(
        F.col("uri").alias("doc_id"),
        "file_id",
        F.coalesce(F.col("content"), F.lit("")).alias("text"),
        "archive_id",
        "modified_at",
    )


# How the texts of compressed files are read, by the end of the name.
DECOMPRESS = {"gz": gzip.decompress, "bz2": bz2.decompress, "deflate": zlib.decompress}


def _file_text(path: str, content: bytes) -> str:
    decompress = DECOMPRESS.get(path.rpartition(".")[2], bytes)
    return decompress(content).decode("utf-8", "replace")


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files, one row per file: its path as ``doc_id`` and its whole ``text``.

    Names starting with '_' or '.' and sub-folders are skipped, compressed files (gzip,
    bzip2, deflate) are decompressed, and invalid UTF-8 bytes become U+FFFD.  Spark lists the
    files in parallel but leaves out those of zero bytes when it reads them, so their
    names are added from the listing.
    """
    files = spark.read.format("binaryFile").load(path)
    # Small files get a task for every few of them, which takes longer than reading them.
    parallelism = spark.sparkContext.defaultParallelism
    total = files.select("length").coalesce(parallelism).agg(F.sum("length")).first()[0] or 0
    files = files.coalesce(max(parallelism, total // FOLDER_SPLIT_BYTES + 1))
    texts = files.select(F.col("path").alias("doc_id"), F.udf(_file_text, "string")("path", "content").alias("text"))
    # The listing gives URIs, the reader paths: without escapes, and with one slash where no host is named.
    names = [(unquote(name).replace(":///", ":/", 1),) for name in files.inputFiles()]
    listed = spark.createDataFrame(names, "doc_id string")
    empty = listed.join(files.select(F.col("path").alias("doc_id")), "doc_id", "left_anti")
    return texts.unionByName(empty.select("doc_id", F.lit("").alias("text"))).where(~is_hidden("doc_id"))


def corpus_table(files: DataFrame) -> DataFrame:
    """The two-column document schema over delivered rows: one row per file_id,
    with the uri as ``fileName`` and the content, unchanged, as ``fileContent``."""
    return distinct_files(files.select("file_id", "uri", "content")).select(
        "file_id",
        F.col("uri").cast("string").alias("fileName"),
        F.col("content").cast("string").alias("fileContent"),
    )


def merge_files(archive: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming file rows into an archive snapshot.

    Exact repeated rows count once; for each uri the newest version wins (see
    :func:`version_order`), and ``source`` says which table it came from.
    """
    both = archive.select(*FILE_COLUMNS, F.lit("archive").alias("source")).unionByName(
        incoming.select(*FILE_COLUMNS, F.lit("incoming").alias("source"))
    )
    return latest_versions(both, extra=["source"]).select(
        "uri", "file_id", "archive_id", "content", "byte_len", "modified_at", "ingested_at", "source"
    )
