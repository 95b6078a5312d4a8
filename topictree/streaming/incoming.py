"""Structured Streaming jobs over files delivered after the archive snapshot.

Every job reads ``incoming_files`` with ``readStream``, keeps its progress in a
checkpoint under the shared folder, and runs with ``availableNow``, so a restart
resumes from the last committed batch.  A file delivered twice is dropped by a stateful
``dropDuplicates`` on ``file_id``, whichever batches the copies land in.

Outputs are written so that replaying a batch after a failure rewrites the
same rows instead of adding them: per-batch outputs go to a ``batch_id``
partition overwritten dynamically, and running aggregates are rewritten whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topictree.operators.terms import term_statistics
from topictree.plans.corpus import MERGE_INCOMING_FILES_SQL, quarantine_sql, stop_words, validate_files
from topictree.plans.terms import term_stats_ctes_sql
from topictree.plans.tree import incoming_tokens, saved_tree
from topictree.session import job_dir
from topictree.sources import files as src
from topictree.sources.versions import input_version, write_once


def _is_one_file(spark: SparkSession, path: str) -> bool:
    """Whether a table is one Parquet file and not a folder of them."""
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])


def incoming_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """``incoming_files`` as a stream; each micro-batch takes all new files, or ``files_per_batch``.

    A table stored as a folder of Parquet files is streamed as it is.  A table
    stored as one file is streamed from its parent folder, with a file-name
    filter that admits only that file.
    """
    path = src.table_path(folder, "incoming_files")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_one_file(spark, path):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(folder)
    return reader.parquet(path)


def _run(stream: DataFrame, base: str, batch_fn=None, output_mode: str = "append") -> None:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", f"{base}/checkpoint")
    query = writer.foreachBatch(batch_fn).trigger(availableNow=True).start()
    query.awaitTermination()


def _stream_dir(spark: SparkSession, job: str, folder: str, *tables: str) -> str:
    """The folder of a stream's progress and results.

    Files added to ``incoming_files`` go on in the same folder.  The stream starts
    anew, in another one, if one of the other ``tables`` it uses has changed, or if
    ``incoming_files`` is a single file and was rewritten: a file source reads no
    file twice.
    """
    incoming = src.table_path(folder, "incoming_files")
    paths = [src.table_path(folder, t) for t in tables]
    if _is_one_file(spark, incoming):
        paths.append(incoming)
    return job_dir(spark, job, incoming, *([*paths, input_version(spark, *paths)] if paths else []))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id``, replacing an earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read_batches(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


# -- snapshot upsert -----------------------------------------------------------


def stream_merge_incoming(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each streamed batch of incoming files into the archive snapshot.

    A batch only writes its own newest version of each uri, next to the snapshot
    and the batches before it.  Which version wins is decided when the table is read,
    so nothing that was written before is ever replaced.
    """
    base = _stream_dir(spark, "stream_merge", folder, "archive_files")
    archive = src.read_table(spark, folder, "archive_files").select(*src.FILE_COLUMNS, F.lit("archive").alias("source"))
    archived = write_once(src.latest_versions(archive, ["source"]), f"{base}/archived")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*src.FILE_COLUMNS, F.lit("incoming").alias("source"))
        _write_batch_partition(src.latest_versions(new, ["source"]), f"{base}/delivered", batch_id)

    _run(incoming_stream(spark, folder), base, upsert)
    delivered = _read_batches(spark, f"{base}/delivered", archived.schema)
    out = src.latest_versions(archived.unionByName(delivered), ["source"])
    return out.select("uri", "file_id", "archive_id", "content", "byte_len", "modified_at", "ingested_at", "source")


# -- running counts ----------------------------------------------------------------


def stream_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running corpus and document frequency of every term over the incoming stream.

    The counts are the state of a streaming aggregation; each batch writes the
    whole current table, which is one row per distinct term.
    """
    # Its state holds sums; a stream that counted rows under another name cannot go on with them.
    base = _stream_dir(spark, "stream_term_sums", folder, "stop_words")
    stops = stop_words(spark, folder)
    files = incoming_stream(spark, folder).dropDuplicates(["file_id"])
    docs = files.select(
        "file_id", "uri", "modified_at", "content"
    )
    tokens = incoming_tokens(docs, stops, deduplicate=False)
    counts = term_statistics(tokens.select("filtered"))
    out = f"{base}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(counts, base, publish, "complete")
    return _read_or_empty(spark, out, "term string, corpus_freq bigint, doc_freq bigint")


def daily_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and unreadable files per delivery day and archive, over the stream."""
    base = _stream_dir(spark, "daily_ingest_counts", folder)
    files = incoming_stream(spark, folder).dropDuplicates(["file_id"])
    counts = files.groupBy(F.to_date("ingested_at").alias("day"), "archive_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.coalesce("byte_len", F.lit(0))).cast("bigint").alias("total_bytes"),
        F.count(F.when(F.col("content").isNull(), 1)).alias("n_null"),
    )
    out = f"{base}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(counts, base, publish, "complete")
    return _read_or_empty(
        spark, out, "day date, archive_id bigint, n_files bigint, total_bytes bigint, n_null bigint"
    )


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if _exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


# -- per-file outputs ------------------------------------------------------------------


def stream_quarantine_incoming(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each new file once as it streams in; clean and bad rows go to two tables."""
    base = _stream_dir(spark, "stream_quarantine", folder, "archives")
    archives = src.read_table(spark, folder, "archives")
    files = incoming_stream(spark, folder).dropDuplicates(["file_id"])
    schema = "file_id bigint, uri string, bad boolean, reason string"

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = validate_files(batch, archives).persist()
        _write_batch_partition(checked.where(~F.col("bad")), f"{base}/clean", batch_id)
        _write_batch_partition(checked.where(F.col("bad")), f"{base}/quarantine", batch_id)
        checked.unpersist()

    _run(files, base, route)
    return _read_batches(spark, f"{base}/clean", schema).unionByName(
        _read_batches(spark, f"{base}/quarantine", schema)
    )


def stream_assign_incoming(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each new file, as it streams in, to a topic and subtopic of the saved tree.

    The model is loaded once before the stream starts and stays fixed.
    """
    base = _stream_dir(spark, "stream_assign", folder, "archive_files", "stop_words")
    model = saved_tree(spark, folder)
    stops = stop_words(spark, folder)
    files = incoming_stream(spark, folder).dropDuplicates(["file_id"])

    def score(batch: DataFrame, batch_id: int) -> None:
        tokens = incoming_tokens(batch, stops, deduplicate=False)
        out = model.assign(tokens, "file_id", keep=["uri"]).select("file_id", "uri", "cluster_id", "subcluster_id")
        _write_batch_partition(out, f"{base}/assigned", batch_id)

    _run(files, base, score)
    return _read_batches(spark, f"{base}/assigned", "file_id bigint, uri string, cluster_id int, subcluster_id int")


# -- reference SQL ----------------------------------------------------------------
#
# DuckDB statements for the final tables of the streams, over the tables
# registered as views under their own names: whatever the batch split, each
# stream must end where one batch computation over all incoming rows ends.

STREAM_MERGE_INCOMING_SQL = MERGE_INCOMING_FILES_SQL

STREAM_TERM_COUNTS_SQL = f"WITH {term_stats_ctes_sql('incoming_files')} SELECT term, corpus_freq, doc_freq FROM stats"

STREAM_QUARANTINE_INCOMING_SQL = quarantine_sql("incoming_files")

DAILY_INGEST_COUNTS_SQL = """
WITH f AS (
  SELECT file_id, min(ingested_at) AS ingested_at, any_value(archive_id) AS archive_id,
         any_value(byte_len) AS byte_len, bool_or(content IS NULL) AS is_null
  FROM incoming_files GROUP BY file_id)
SELECT CAST(ingested_at AS DATE) AS day, archive_id, count(*) AS n_files,
       sum(coalesce(byte_len, 0))::BIGINT AS total_bytes, count(*) FILTER (WHERE is_null) AS n_null
FROM f GROUP BY 1, 2
"""
