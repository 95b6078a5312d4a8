"""Jobs over the delivered file table: documents, cleaning, paths, versions and checks.

Each job takes a SparkSession and the folder that holds the Parquet tables
(``archive_files``, ``incoming_files``, ``archives``, ``stop_words``) and
returns a DataFrame.  Per-row work (cleaning, tokenizing, flags) runs before any
shuffle, and the shuffles that remove repeated deliveries carry only the
columns the job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictree.functions.paths import extension, file_name, is_compressed, is_hidden, scheme
from topictree.functions.text import clean_text as clean_text_col
from topictree.functions.text import collapse_whitespace as collapse_whitespace_col
from topictree.functions.text import drop_short_words as drop_short_words_col
from topictree.functions.text import lowercase_text as lowercase_text_col
from topictree.functions.text import strip_non_alpha as strip_non_alpha_col
from topictree.functions.text import distinct_nonempty_tokens, joined_tokens
from topictree.functions.text import remove_stop_words as remove_stop_words_col
from topictree.functions.text import tokenize as tokenize_col
from topictree.operators.joins import join_groups
from topictree.operators.minhash import near_duplicate_pairs
from topictree.session import cut_lineage, job_dir
from topictree.sources import files as src
from topictree.sources.versions import input_version, kept_as, write_once

THIRTY_DAYS_MICROS = 30 * 24 * 3600 * 1_000_000


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """The archive snapshot, spread over all cores."""
    return src.spread(src.read_table(spark, folder, "archive_files"))


def stop_words(spark: SparkSession, folder: str) -> list[str]:
    """The English stop words of ``folder``'s ``stop_words`` table."""
    return src.stop_word_list(src.read_table(spark, folder, "stop_words"))


def distinct_documents(files: DataFrame, *columns: str) -> DataFrame:
    """One row per file_id with ``text`` (null content read as '') and ``columns``."""
    cols = [c for c in columns if c not in ("file_id", "text")]
    docs = src.distinct_files(files.select("file_id", "content", *cols))
    return docs.select("file_id", *cols, F.coalesce("content", F.lit("")).alias("text"))


def document_tokens(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Tokens of every distinct file_id: ``(file_id, *columns, cleaned, words, filtered)``.

    Cleaning runs per row before repeated deliveries are dropped, so the regex work
    never waits for a shuffle.  The shuffle that drops repeats carries each cleaned
    text once; splitting it into tokens, which take several times its memory, comes
    after.  Repeated deliveries are exact copies, so they give identical tokens.
    """
    stops = stop_words(spark, folder)
    files = archive_files(spark, folder)
    cleaned = src.distinct_files(files.select("file_id", *columns, clean_text_col("content").alias("cleaned")))
    words = cleaned.select("file_id", *columns, "cleaned", tokenize_col("cleaned").alias("words"))
    return words.select("*", remove_stop_words_col("words", stops).alias("filtered"))


def document_texts(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``(file_id, *columns, filtered)``: the tokens of :func:`document_tokens` without stop words, joined by spaces.

    For jobs that count or weigh the tokens and need no row or array of them.
    """
    files = archive_files(spark, folder)
    filtered = joined_tokens(clean_text_col("content"), stop_words(spark, folder))
    return src.distinct_files(files.select("file_id", *columns, filtered.alias("filtered")))


# -- documents -----------------------------------------------------------------


def read_text_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """One row per visible uri with its newest version's whole text."""
    corpus = src.read_text_corpus(archive_files(spark, folder))
    return corpus.select("doc_id", "file_id", "text")


def corpus_table(spark: SparkSession, folder: str) -> DataFrame:
    """The two-column document schema, one row per delivered file_id."""
    return src.corpus_table(archive_files(spark, folder))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct file's text after the four cleaning steps."""
    docs = distinct_documents(archive_files(spark, folder))
    return docs.select("file_id", clean_text_col("text").alias("cleaned"))


def _cleaning_step(spark: SparkSession, folder: str, steps: int) -> DataFrame:
    """Each distinct file's text after the first ``steps`` cleaning steps."""
    docs = distinct_documents(archive_files(spark, folder))
    text = F.col("text")
    for step in (lowercase_text_col, collapse_whitespace_col, strip_non_alpha_col, drop_short_words_col)[:steps]:
        text = step(text)
    return docs.select("file_id", text.alias("text"))


def lowercase_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning step 1 alone: each distinct file's text, lower-cased."""
    return _cleaning_step(spark, folder, 1)


def collapse_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning steps 1-2: lower-cased text with every white-space run made one space."""
    return _cleaning_step(spark, folder, 2)


def strip_non_alpha(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning steps 1-3: only a-z and single spaces left."""
    return _cleaning_step(spark, folder, 3)


def drop_short_words(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning steps 1-4: words of one or two letters deleted as well (the cleaned text)."""
    return _cleaning_step(spark, folder, 4)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered tokens of each cleaned file, with their number."""
    docs = document_tokens(spark, folder)
    return docs.select("file_id", "words", F.size("words").cast("bigint").alias("n_tokens"))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens without English stop words, with the number dropped."""
    docs = document_tokens(spark, folder)
    return docs.select(
        "file_id", "filtered", (F.size("words") - F.size("filtered")).cast("bigint").alias("n_removed")
    )


def preprocess_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text, tokens and stop-word-free tokens of every distinct file."""
    return document_tokens(spark, folder).select("file_id", "cleaned", "words", "filtered")


# -- paths and versions ------------------------------------------------------------


def file_path_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Scheme, file name, extension and folder-reader flags of every distinct uri."""
    uris = src.read_table(spark, folder, "archive_files").select("uri").distinct()
    return uris.select(
        "uri",
        scheme("uri").alias("scheme"),
        file_name("uri").alias("file_name"),
        extension("uri").alias("extension"),
        is_hidden("uri").alias("hidden"),
        is_compressed("uri").alias("compressed"),
    )


def file_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per uri: versions, first and last modification, newest version, and
    whether its text ever changed.

    One aggregation keyed by uri.  Texts are hashed on the scan, so no text is
    shuffled.  Repeated deliveries are exact copies, so the smallest and largest
    digest over all rows equal those over the versions; comparing them (plus null
    against non-null) tells whether the text changed without collecting any uri's
    versions into a list.
    """
    files = src.read_table(spark, folder, "archive_files").select(
        "uri", "file_id", "modified_at", "ingested_at", F.sha2("content", 256).alias("digest")
    )
    agg = files.groupBy("uri").agg(
        F.count_distinct("file_id").alias("n_versions"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
        F.max_by("file_id", src.version_order()).alias("latest_file_id"),
        F.min("digest").alias("_lo"),
        F.max("digest").alias("_hi"),
        F.count("digest").alias("_n_content"),
        F.count(F.lit(1)).alias("_n_rows"),
    )
    changed = (F.col("_lo") != F.col("_hi")) | (
        (F.col("_n_content") > 0) & (F.col("_n_content") < F.col("_n_rows"))
    )
    return agg.select(
        "uri", "n_versions", "first_modified", "last_modified", "latest_file_id",
        F.coalesce(changed, F.lit(False)).alias("content_changed"),
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """File versions delivered more than 30 days after their modification."""
    files = src.read_table(spark, folder, "archive_files")
    delay = F.timestamp_diff("MICROSECOND", F.col("modified_at"), F.col("ingested_at"))
    late = files.where(F.col("modified_at").isNotNull()).select(
        "file_id", "uri", "archive_id", delay.alias("_delay")
    ).where(F.col("_delay") > THIRTY_DAYS_MICROS)
    out = late.select(
        "file_id", "uri", "archive_id", F.floor(F.col("_delay") / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")
    )
    return src.distinct_files(out)


# -- duplicates ----------------------------------------------------------------


def _groups_by_key(files: DataFrame, key: F.Column) -> DataFrame:
    """Visible documents sharing ``key`` with at least one other: ``(doc_id, group_id, group_size)``.

    ``key`` is worked out from ``content``; documents with a null or empty key are left
    out.  It is hashed on the scan, so the shuffles carry a 64-character digest instead
    of the text.  Group sizes come from a partial aggregation, so a text copied a
    million times costs one row per task before the shuffle; the join back to the
    members is left to the planner (AQE splits a skewed key).
    """
    rows = files.where(~is_hidden("uri")).select(
        F.col("uri").alias("doc_id"), "file_id", "modified_at", "ingested_at",
        F.when(key != "", F.sha2(key, 256)).alias("digest"),
    )
    keyed = rows.groupBy("doc_id").agg(F.max_by("digest", src.version_order()).alias("_key"))
    keyed = keyed.where(F.col("_key").isNotNull())
    groups = (
        keyed.groupBy("_key")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("doc_id").alias("group_id"))
        .where(F.col("group_size") >= 2)
    )
    return keyed.join(groups, "_key").select("doc_id", "group_id", "group_size")


def exact_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Visible documents whose whole text equals another document's."""
    return _groups_by_key(archive_files(spark, folder), F.col("content"))


def near_duplicate_key(text: F.Column | str) -> F.Column:
    """Cleaned text with space runs collapsed and the ends trimmed."""
    return F.trim(F.regexp_replace(clean_text_col(text), " +", " "))


def near_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Visible documents that become identical after cleaning."""
    return _groups_by_key(archive_files(spark, folder), near_duplicate_key("content"))


MINHASH_MIN_WORDS = 5
MINHASH_THRESHOLD = 0.8


def near_duplicate_minhash(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of visible documents whose sets of cleaned words overlap by at least 0.8 (Jaccard).

    A document's set is its distinct non-empty tokens, stop words kept;
    documents with fewer than five such words are left out.  Candidates come
    from MinHash banding, so not every pair is compared, and each reported
    similarity is exact.
    """
    # Cleaned before each path's newest version is chosen.
    files = archive_files(spark, folder).withColumn("content", clean_text_col("content"))
    words = src.read_text_corpus(files).select("doc_id", tokenize_col("text").alias("words"))
    # Candidates, their check and the groups of equal sets all read the sets: the texts are cleaned once.
    sets = cut_lineage(words.select("doc_id", distinct_nonempty_tokens("words").alias("tokens")))
    return near_duplicate_pairs(sets.where(F.size("tokens") >= MINHASH_MIN_WORDS), MINHASH_THRESHOLD)


# -- profiles and checks -----------------------------------------------------------


def corpus_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, files, paths, unreadable and empty files, bytes and tokens per archive.

    Token counts are computed per row before repeated deliveries are dropped, so
    the shuffle that drops them carries a handful of numbers, not the text.
    """
    files = archive_files(spark, folder)
    stops = stop_words(spark, folder)
    # The cleaned text is a column of its own, since splitting it into tokens reads it several times.
    cleaned = files.withColumn("cleaned", clean_text_col("content"))
    per_row = cleaned.select(
        "file_id", "archive_id",
        F.col("content").isNull().alias("is_null"),
        (F.col("content") == "").alias("is_empty"),
        F.coalesce("byte_len", F.lit(0)).alias("bytes"),
        remove_stop_words_col(tokenize_col("cleaned"), stops).alias("f"),
    ).select(
        "file_id", "archive_id", "is_null", "is_empty", "bytes",
        F.size("f").cast("bigint").alias("n_tokens"),
        F.size(F.filter("f", lambda t: t == F.lit(""))).cast("bigint").alias("n_empty_tokens"),
    )
    per_file = src.distinct_files(per_row).groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("is_null"), 1)).alias("n_null"),
        F.count(F.when(F.col("is_empty"), 1)).alias("n_empty"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.sum("n_tokens").cast("bigint").alias("n_tokens"),
        F.sum("n_empty_tokens").cast("bigint").alias("n_empty_tokens"),
    )
    per_row_counts = files.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("uri").alias("n_uris")
    )
    out = join_groups(per_row_counts, per_file, ["archive_id"])
    return out.select(
        "archive_id", "n_rows", "n_files", "n_uris", "n_null", "n_empty", "total_bytes", "n_tokens", "n_empty_tokens"
    )


def quarantine_reason(archive_known: F.Column) -> F.Column:
    """The first reason a file row is unfit for clustering, or null."""
    name = file_name("uri")
    return (
        F.when(F.col("content").isNull(), F.lit("null_content"))
        .when(F.col("content") == "", F.lit("empty_content"))
        .when(name.startswith("_") | name.startswith("."), F.lit("hidden_name"))
        .when(F.col("archive_id").isNull() | ~archive_known, F.lit("unknown_archive"))
        .when(~F.col("content").rlike("[a-zA-Z]"), F.lit("no_words"))
    )


def validate_files(files: DataFrame, archives: DataFrame) -> DataFrame:
    """``(file_id, uri, bad, reason)`` for every row of ``files``.

    The archive list is a dimension table; the planner broadcasts it when its
    statistics show it is small and shuffles it otherwise.
    """
    known = archives.select(F.col("archive_id").alias("_known_id")).distinct()
    joined = files.join(known, files["archive_id"] == known["_known_id"], "left")
    reason = quarantine_reason(F.col("_known_id").isNotNull())
    return joined.select("file_id", "uri", reason.alias("reason")).select(
        "file_id", "uri", F.col("reason").isNotNull().alias("bad"), "reason"
    )


def version_dir(spark: SparkSession, job: str, folder: str, *tables: str, settings: object = None) -> str:
    """A folder for what ``job`` makes of this version of the tables with these settings."""
    paths = [src.table_path(folder, t) for t in tables]
    return job_dir(spark, job, *paths, input_version(spark, *paths), kept_as(settings))


def quarantine_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Give every distinct archive file at most one reason it is unfit.

    Passing rows go to a clean table and the others, with their reason, to a
    quarantine table; the result is read back from both.
    """
    files = archive_files(spark, folder)
    checked = src.distinct_files(validate_files(files, src.read_table(spark, folder, "archives")))
    base = version_dir(spark, "quarantine", folder, "archive_files", "archives")
    clean = write_once(checked.where(~F.col("bad")), f"{base}/clean")
    return clean.unionByName(write_once(checked.where(F.col("bad")), f"{base}/quarantine"))


# -- merging -------------------------------------------------------------------


def merged_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming files into the archive and write the snapshot table.

    Each version of the input has a snapshot of its own, so results of earlier
    merges stay readable, and merging the same input again writes nothing.  Returns
    the table read back from where it was written.
    """
    archive = src.read_table(spark, folder, "archive_files")
    incoming = src.read_table(spark, folder, "incoming_files")
    path = version_dir(spark, "snapshot", folder, "archive_files", "incoming_files")
    return write_once(src.merge_files(archive, incoming), path)


def merge_incoming_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming files into the archive snapshot; the newest version of each uri wins."""
    return merged_snapshot(spark, folder)


# -- reference SQL ----------------------------------------------------------------
#
# DuckDB statements that state the results of the jobs above exactly, over the
# tables registered as views under their own names.  Tests run them next to the
# Spark jobs and compare the rows.


def cleaning_steps_sql(text: str) -> list[str]:
    """The four cleaning steps as DuckDB expressions over ``text``, each one
    applied to the result of the one before."""
    # Java lower-cases capital I with dot above (U+0130) to 'i' and a combining
    # dot (U+0307); DuckDB gives a plain 'i', so the pair is written out first.
    lowered = f"lower(replace({text}, chr(304), 'i' || chr(775)))"
    collapsed = rf"regexp_replace({lowered}, '[ \t\n\x0B\f\r]+', ' ', 'g')"
    letters = f"regexp_replace({collapsed}, '[^a-z ]', '', 'g')"
    short = rf"regexp_replace({letters}, '\b[a-z]{{1,2}}\b', '', 'g')"
    return [lowered, collapsed, letters, short]


def clean_sql(text: str) -> str:
    """The four cleaning steps as a DuckDB expression over ``text``."""
    return cleaning_steps_sql(text)[-1]


def file_name_sql(uri: str) -> str:
    """The part of ``uri`` after its last '/'."""
    return f"regexp_extract({uri}, '[^/]*$')"


def hidden_sql(uri: str) -> str:
    name = file_name_sql(uri)
    return f"(starts_with({name}, '_') OR starts_with({name}, '.'))"


def documents_ctes_sql(table: str = "archive_files") -> str:
    """CTEs ``files``, ``cleaned``, ``tok`` and ``docs``: one row per distinct
    file_id of ``table`` with its cleaned text, tokens and filtered tokens."""
    return f"""files AS (
    SELECT file_id, any_value(uri) AS uri, any_value(archive_id) AS archive_id,
           any_value(modified_at) AS modified_at, min(ingested_at) AS ingested_at,
           any_value(byte_len) AS byte_len, any_value(content) AS content,
           coalesce(any_value(content), '') AS text
    FROM {table} GROUP BY file_id),
  cleaned AS (SELECT *, {clean_sql('text')} AS cleaned FROM files),
  tok AS (
    SELECT *, CASE WHEN length(cleaned) > 0 AND length(rtrim(cleaned)) = 0 THEN []::VARCHAR[]
                   ELSE string_split(rtrim(cleaned), ' ') END AS words
    FROM cleaned),
  stop_list AS (SELECT list(word) AS stops FROM stop_words WHERE lang = 'en'),
  docs AS (
    SELECT tok.*, list_filter(words, lambda w: NOT list_contains(stop_list.stops, w)) AS filtered
    FROM tok, stop_list)"""


NEWEST_VERSION_ORDER_SQL = "modified_at DESC NULLS LAST, ingested_at DESC, file_id DESC"

READ_TEXT_CORPUS_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY uri ORDER BY {NEWEST_VERSION_ORDER_SQL}) AS rn
  FROM archive_files WHERE NOT {hidden_sql('uri')})
SELECT uri AS doc_id, file_id, coalesce(content, '') AS text FROM v WHERE rn = 1
"""

CORPUS_TABLE_SQL = """
SELECT file_id, any_value(uri) AS "fileName", any_value(content) AS "fileContent"
FROM archive_files GROUP BY file_id
"""

CLEAN_TEXT_SQL = f"WITH {documents_ctes_sql()} SELECT file_id, cleaned FROM cleaned"

def _cleaning_step_sql(steps: int) -> str:
    return f"WITH {documents_ctes_sql()} SELECT file_id, {cleaning_steps_sql('text')[steps - 1]} AS text FROM files"


LOWERCASE_TEXT_SQL = _cleaning_step_sql(1)
COLLAPSE_WHITESPACE_SQL = _cleaning_step_sql(2)
STRIP_NON_ALPHA_SQL = _cleaning_step_sql(3)
DROP_SHORT_WORDS_SQL = _cleaning_step_sql(4)

TOKENIZE_SQL = f"WITH {documents_ctes_sql()} SELECT file_id, words, len(words)::BIGINT AS n_tokens FROM tok"

REMOVE_STOP_WORDS_SQL = f"""WITH {documents_ctes_sql()}
SELECT file_id, filtered, (len(words) - len(filtered))::BIGINT AS n_removed FROM docs"""

PREPROCESS_CORPUS_SQL = f"WITH {documents_ctes_sql()} SELECT file_id, cleaned, words, filtered FROM docs"

FILE_PATH_PARTS_SQL = f"""
WITH p AS (SELECT DISTINCT uri, {file_name_sql('uri')} AS name FROM archive_files)
SELECT uri, split_part(uri, ':', 1) AS scheme, name AS file_name,
       CASE WHEN position('.' IN substr(name, 2)) > 0 THEN lower(regexp_extract(name, '[^.]*$')) ELSE '' END
         AS extension,
       (starts_with(name, '_') OR starts_with(name, '.')) AS hidden,
       lower(name) LIKE '%.gz' AS compressed
FROM p
"""

FILE_VERSION_HISTORY_SQL = f"""
WITH r AS (
  SELECT uri, file_id, row_number() OVER (PARTITION BY uri ORDER BY {NEWEST_VERSION_ORDER_SQL}) AS rn
  FROM archive_files),
g AS (
  SELECT uri, count(DISTINCT file_id) AS n_versions, min(modified_at) AS first_modified,
         max(modified_at) AS last_modified,
         count(DISTINCT content) + CASE WHEN count(*) > count(content) THEN 1 ELSE 0 END >= 2 AS content_changed
  FROM archive_files GROUP BY uri)
SELECT g.uri, n_versions, first_modified, last_modified, r.file_id AS latest_file_id, content_changed
FROM g JOIN r ON g.uri = r.uri AND r.rn = 1
"""

LATE_ARRIVALS_SQL = """
SELECT DISTINCT file_id, uri, archive_id,
       (date_diff('microsecond', modified_at, ingested_at) // 1000000)::BIGINT AS delay_seconds
FROM archive_files
WHERE modified_at IS NOT NULL AND date_diff('microsecond', modified_at, ingested_at) > 2592000000000
"""

EXACT_DUPLICATE_FILES_SQL = f"""
WITH d AS ({READ_TEXT_CORPUS_SQL}),
g AS (SELECT text, count(*) AS group_size, min(doc_id) AS group_id FROM d WHERE text <> ''
      GROUP BY text HAVING count(*) >= 2)
SELECT d.doc_id, g.group_id, g.group_size FROM d JOIN g ON d.text = g.text
"""

NEAR_DUPLICATE_FILES_SQL = f"""
WITH d AS ({READ_TEXT_CORPUS_SQL}),
k AS (SELECT doc_id, trim(regexp_replace({clean_sql('text')}, ' +', ' ', 'g')) AS key FROM d),
g AS (SELECT key, count(*) AS group_size, min(doc_id) AS group_id FROM k WHERE key <> ''
      GROUP BY key HAVING count(*) >= 2)
SELECT k.doc_id, g.group_id, g.group_size FROM k JOIN g ON k.key = g.key
"""

CORPUS_STATISTICS_SQL = f"""
WITH {documents_ctes_sql()},
r AS (SELECT archive_id, count(*) AS n_rows, count(DISTINCT uri) AS n_uris FROM archive_files GROUP BY archive_id),
f AS (
  SELECT archive_id, count(*) AS n_files,
         count(*) FILTER (WHERE content IS NULL) AS n_null,
         count(*) FILTER (WHERE content = '') AS n_empty,
         sum(coalesce(byte_len, 0))::BIGINT AS total_bytes,
         sum(len(filtered))::BIGINT AS n_tokens,
         sum(len(list_filter(filtered, lambda t: t = '')))::BIGINT AS n_empty_tokens
  FROM docs GROUP BY archive_id)
SELECT r.archive_id, n_rows, n_files, n_uris, n_null, n_empty, total_bytes, n_tokens, n_empty_tokens
FROM r JOIN f ON r.archive_id IS NOT DISTINCT FROM f.archive_id
"""


def quarantine_sql(table: str) -> str:
    """Reason per distinct file_id of ``table``, as :func:`validate_files` gives it."""
    return f"""
WITH f AS (
  SELECT file_id, any_value(uri) AS uri, any_value(archive_id) AS archive_id, any_value(content) AS content
  FROM {table} GROUP BY file_id),
r AS (
  SELECT f.file_id, f.uri,
         CASE WHEN f.content IS NULL THEN 'null_content'
              WHEN f.content = '' THEN 'empty_content'
              WHEN {hidden_sql('f.uri')} THEN 'hidden_name'
              WHEN f.archive_id IS NULL OR a.archive_id IS NULL THEN 'unknown_archive'
              WHEN NOT regexp_matches(f.content, '[a-zA-Z]') THEN 'no_words' END AS reason
  FROM f LEFT JOIN archives a ON f.archive_id = a.archive_id)
SELECT file_id, uri, reason IS NOT NULL AS bad, reason FROM r
"""


QUARANTINE_BAD_FILES_SQL = quarantine_sql("archive_files")

MERGE_INCOMING_FILES_SQL = f"""
WITH u AS (
  SELECT file_id, uri, archive_id, content, byte_len, modified_at, ingested_at, 'archive' AS source FROM archive_files
  UNION ALL
  SELECT file_id, uri, archive_id, content, byte_len, modified_at, ingested_at, 'incoming' AS source FROM incoming_files),
r AS (SELECT *, row_number() OVER (PARTITION BY uri ORDER BY {NEWEST_VERSION_ORDER_SQL}) AS rn FROM u)
SELECT uri, file_id, archive_id, content, byte_len, modified_at, ingested_at, source FROM r WHERE rn = 1
"""
