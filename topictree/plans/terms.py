"""Jobs over term statistics: vocabularies, IDF, TF-IDF, topic labels and term profiles.

Documents are the distinct file_ids of the archive with their stop-word-free
tokens (see :mod:`topictree.plans.corpus`).  A vocabulary holds at most a few
hundred terms, so it is fitted in one aggregation, brought to the driver and
broadcast inside every featurizing task; documents are never shuffled to be
weighted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictree.functions.text import clean_text, tokenize
from topictree.operators.cooccurrence import cooccurrence
from topictree.operators.features import feature_rows, featurize, vocabulary_index
from topictree.operators.neighbours import top_neighbours
from topictree.operators.postings import postings
from topictree.operators.terms import fit_vocabulary, term_statistics
from topictree.operators.topics import rank_topic_terms, topic_labels, topic_term_weights
from topictree.plans.corpus import READ_TEXT_CORPUS_SQL, archive_files, document_texts, document_tokens, documents_ctes_sql
from topictree.plans.corpus import stop_words, version_dir
from topictree.session import cut_lineage
from topictree.sources import files as src
from topictree.sources.versions import write_once

VOCAB_SIZE = 200
MIN_DF = 10
ARCHIVE_VOCAB_SIZE = 150
ARCHIVE_MIN_DF = 5
TOP_TERMS = 10
PHRASE_MIN_DF = 10
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000

VOCAB_SCHEMA = "term string, term_idx int, corpus_freq bigint, doc_freq bigint, n_docs bigint, idf double"


def collected_vocabulary(tokens: DataFrame, vocab_size: int = VOCAB_SIZE, min_df: int = MIN_DF) -> DataFrame:
    """Fit a corpus vocabulary and return it as a small local table.

    The fit is one aggregation over the tokens; its result holds at most
    ``vocab_size`` rows, so collecting it is safe, and later plans start from
    those rows instead of repeating the fit.
    """
    rows = fit_vocabulary(tokens, vocab_size, min_df).select(
        "term", "term_idx", "corpus_freq", "doc_freq", "n_docs", "idf"
    ).collect()
    return tokens.sparkSession.createDataFrame([tuple(r) for r in rows], VOCAB_SCHEMA)


def corpus_features(spark: SparkSession, folder: str, *columns: str, normalize: bool = False) -> DataFrame:
    """TF-IDF features of every distinct file against the corpus vocabulary.

    ``(file_id, *columns, dim, terms, idf, term_idx, tf, w, norm2)``.
    """
    # The vocabulary and the weights both read the tokens; the texts are cleaned once.
    tokens = cut_lineage(document_texts(spark, folder, *columns))
    vocab = collected_vocabulary(tokens)
    return featurize(tokens, vocabulary_index(vocab), keep=["file_id", *columns], normalize=normalize)


# -- phrases -----------------------------------------------------------------------


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of neighbouring words that at least 10 documents hold, more often than chance.

    ``(first_word, second_word, n_occurrences, n_docs, lift)``.  ``lift`` is how many
    times more often the pair occurs than if first and second words were drawn apart.
    Stop words and deleted short words separate their neighbours.
    """
    stops = stop_words(spark, folder)
    # Cleaned on the scan's partitions, before each path's newest version is chosen.
    files = archive_files(spark, folder).withColumn("content", clean_text("content"))
    docs = src.read_text_corpus(files).select("doc_id", tokenize("text").alias("words"))

    def telling(word: Column) -> Column:
        return word.isNotNull() & (word != "") & ~word.isin(stops)

    pairs = F.transform(
        "words", lambda w, i: F.struct(w.alias("first_word"), F.get(F.col("words"), i + 1).alias("second_word"))
    )
    pairs = F.filter(pairs, lambda p: telling(p["first_word"]) & telling(p["second_word"]))
    by_doc = docs.select("doc_id", F.explode(pairs).alias("pair")).groupBy("doc_id", "pair").agg(F.count("*").alias("n"))
    counts = cut_lineage(
        by_doc.groupBy("pair").agg(F.sum("n").alias("n_occurrences"), F.count("*").alias("n_docs")).select("pair.*", "n_occurrences", "n_docs")
    )
    firsts = counts.groupBy("first_word").agg(F.sum("n_occurrences").cast("double").alias("n_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("n_occurrences").cast("double").alias("n_second"))
    total = float(counts.agg(F.sum("n_occurrences")).first()[0] or 0)
    lift = F.col("n_occurrences") * F.lit(total) / (F.col("n_first") * F.col("n_second"))
    phrases = counts.where(F.col("n_docs") >= PHRASE_MIN_DF).join(firsts, "first_word").join(seconds, "second_word")
    return phrases.select("first_word", "second_word", "n_occurrences", "n_docs", lift.alias("lift")).where("lift > 1")


# -- search ------------------------------------------------------------------------


def archive_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each word stands in each document: ``(term, doc_id, n_occurrences, positions)``.

    Positions count all tokens of a document from 0, so the words of a phrase stand one
    after another; stop words and empty tokens take a place but are not indexed.  The
    index is written in the order of its terms, so looking one up reads only the row
    groups that can hold it.  A frequent term may span several files.
    """
    stops = stop_words(spark, folder)
    # Cleaned on the scan's partitions, before each path's newest version is chosen.
    files = archive_files(spark, folder).withColumn("content", clean_text("content"))
    words = src.read_text_corpus(files).select("doc_id", tokenize("text").alias("words"))
    entries = words.select("doc_id", F.explode(postings("words", ["", *stops])).alias("entry")).select("doc_id", "entry.*")
    index = entries.select("term", "doc_id", F.size("positions").cast("long").alias("n_occurrences"), "positions")
    path = version_dir(spark, "search_index", folder, "archive_files", "stop_words")
    return write_once(index.repartitionByRange("term", "doc_id").sortWithinPartitions("term", "doc_id"), path)


# -- vocabulary and weights ------------------------------------------------------


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most frequent terms among those in at least 10 documents."""
    tokens = document_texts(spark, folder).select("file_id", "filtered")
    return fit_vocabulary(tokens, VOCAB_SIZE, MIN_DF).select("term", "term_idx", "corpus_freq", "doc_freq")


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed IDF of every corpus vocabulary term."""
    tokens = document_texts(spark, folder).select("file_id", "filtered")
    return fit_vocabulary(tokens, VOCAB_SIZE, MIN_DF).select("term", "doc_freq", "n_docs", "idf")


def document_frequency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences and document frequency of every corpus term, uncapped."""
    tokens = document_texts(spark, folder).select("filtered")
    return term_statistics(tokens).select("term", "corpus_freq", "doc_freq")


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each vocabulary term per document."""
    return feature_rows(corpus_features(spark, folder), ["file_id"]).select("file_id", "term", "tf")


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary counts weighted by corpus IDF, not normalised."""
    return feature_rows(corpus_features(spark, folder), ["file_id"]).select("file_id", "term", "tfidf")


def feature_space(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, IDF and TF-IDF of every document; a document without terms gets one empty row."""
    rows = feature_rows(corpus_features(spark, folder), ["file_id"], empty_row=True)
    return rows.select("file_id", "term", "tf", "idf", "tfidf")


def tfidf_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's ten heaviest vocabulary terms.

    Ranked inside each document's row (a sort of at most 200 entries), so no
    window or shuffle is needed.
    """
    feats = corpus_features(spark, folder)
    entries = F.filter(
        F.arrays_zip(
            F.transform("w", lambda x: -x).alias("neg"),
            F.transform("term_idx", lambda i: F.element_at("terms", i + 1)).alias("term"),
            F.col("w").alias("tfidf"),
        ),
        lambda e: e["tfidf"] > 0,
    )
    top = F.slice(F.array_sort(entries), 1, TOP_TERMS)
    out = feats.select("file_id", F.posexplode(top).alias("pos", "e"))
    return out.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("rank"), "e.term", "e.tfidf"
    )


# -- topic labels ---------------------------------------------------------------


def topic_term_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus topic vocabulary (100 terms in at least 5 documents) with IDF."""
    tokens = document_texts(spark, folder).select("file_id", "filtered")
    return topic_term_weights(tokens).select("term", "corpus_freq", "doc_freq", "idf")


def topic_term_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The topic terms ranked rarest first, as a label reads them."""
    tokens = document_texts(spark, folder).select("file_id", "filtered")
    ranked = rank_topic_terms(topic_term_weights(tokens))
    return ranked.select("term", "rank", "doc_freq", "corpus_freq", "idf")


def topic_label(spark: SparkSession, folder: str) -> DataFrame:
    """One label for the whole corpus: its five rarest topic terms."""
    tokens = document_texts(spark, folder).select("file_id", "filtered")
    return topic_labels(tokens).select("label", "n_terms")


def topic_labels_per_archive(spark: SparkSession, folder: str) -> DataFrame:
    """A label per archive, fitted on that archive's documents alone."""
    tokens = document_texts(spark, folder, "archive_id").select("archive_id", "filtered")
    labels = topic_labels(tokens, by=["archive_id"])
    names = src.read_table(spark, folder, "archives").select("archive_id", "name")
    out = labels.join(names, "archive_id", "left")
    return out.select("archive_id", "name", "n_docs", "label")


def topic_labels_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """A label per modification year, fitted on that year's documents alone."""
    tokens = document_texts(spark, folder, "modified_at")
    dated = tokens.where(F.col("modified_at").isNotNull()).select(
        F.year("modified_at").cast("int").alias("year"), "filtered"
    )
    return topic_labels(dated, by=["year"]).select("year", "n_docs", "label")


def vocabulary_per_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary (150 terms in at least 5 documents) and IDF refitted inside each archive."""
    tokens = document_texts(spark, folder, "archive_id").select("archive_id", "filtered")
    vocab = fit_vocabulary(tokens, ARCHIVE_VOCAB_SIZE, ARCHIVE_MIN_DF, by=["archive_id"])
    return vocab.select("archive_id", "term", "corpus_freq", "doc_freq", "idf")


# -- profiles ------------------------------------------------------------------


def term_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """For every pair of vocabulary terms, the documents holding both."""
    tokens = cut_lineage(document_texts(spark, folder))
    vocab = collected_vocabulary(tokens)
    dim = vocab.count()
    feats = featurize(tokens, vocabulary_index(vocab), keep=["file_id"])
    pairs = cooccurrence(feats, dim)
    names = vocab.select("term_idx", "term")
    named = (
        pairs.join(F.broadcast(names.withColumnsRenamed({"term_idx": "a", "term": "ta"})), "a")
        .join(F.broadcast(names.withColumnsRenamed({"term_idx": "b", "term": "tb"})), "b")
    )
    return named.select(
        F.least("ta", "tb").alias("term_a"), F.greatest("ta", "tb").alias("term_b"), F.col("n").alias("n_docs")
    )


def archive_profiles(feats: DataFrame) -> DataFrame:
    """``(archive_id, profile, norm)``: each archive's summed TF-IDF as a dense
    vector over the vocabulary (at most 200 entries), for archives with a
    nonzero sum.

    Sums per (archive, term) use partial aggregation, so a hot archive costs no
    more shuffle than a small one.
    """
    sums = (
        feats.where(F.col("archive_id").isNotNull())
        .select("archive_id", "dim", F.explode(F.arrays_zip("term_idx", "w")).alias("e"))
        .groupBy("archive_id", "dim", F.col("e.term_idx").alias("term_idx"))
        .agg(F.sum("e.w").alias("s"))
    )
    dense = sums.groupBy("archive_id", "dim").agg(F.map_from_entries(F.collect_list(F.struct("term_idx", "s"))).alias("m"))
    profile = F.transform(
        F.sequence(F.lit(0), F.col("dim") - 1), lambda i: F.coalesce(F.element_at("m", i), F.lit(0.0))
    )
    out = dense.select("archive_id", profile.alias("profile"))
    out = out.select("archive_id", "profile", F.sqrt(F.aggregate("profile", F.lit(0.0), lambda a, x: a + x * x)).alias("norm"))
    return out.where(F.col("norm") > 0)


def archive_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity of the archives' summed TF-IDF profiles.

    The pair step joins the archive profiles with themselves.  Its input has one
    row per archive (a fixed dimension table, not the documents), so every pair
    of archives is compared directly.
    """
    feats = corpus_features(spark, folder, "archive_id")
    prof = archive_profiles(feats)
    a = prof.select(F.col("archive_id").alias("archive_a"), F.col("profile").alias("pa"), F.col("norm").alias("na"))
    b = prof.select(F.col("archive_id").alias("archive_b"), F.col("profile").alias("pb"), F.col("norm").alias("nb"))
    pairs = a.join(b, F.col("archive_a") < F.col("archive_b"))
    dot = F.aggregate(F.zip_with("pa", "pb", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    sim = F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot / (F.col("na") * F.col("nb"))))
    return pairs.select("archive_a", "archive_b", sim.alias("similarity"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's five most similar other documents by cosine of TF-IDF vectors.

    Exact: blocks of documents are compared pairwise as dense matrices (see
    :mod:`topictree.operators.neighbours`), keeping only the best five per row.
    """
    feats = cut_lineage(corpus_features(spark, folder).select("file_id", "dim", "term_idx", "w"))
    dim = feats.agg(F.max("dim")).first()[0] or 0
    return top_neighbours(feats, dim, k=5)


# -- one-pass estimates -----------------------------------------------------------


def approx_doc_freq(spark: SparkSession, folder: str) -> DataFrame:
    """Documents holding each term, counted in one pass.

    Each document contributes its distinct tokens once; the count per term is a
    partial aggregation, so the shuffle carries one row per distinct term and
    task.  The count is exact, which is within any error bound.
    """
    tokens = document_tokens(spark, folder).select(F.array_distinct("filtered").alias("t"))
    terms = tokens.select(F.explode("t").alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most frequent corpus terms with their occurrence counts.

    Counts come from one partial aggregation; the top 200 are taken with a
    per-task top-k before a single small merge.
    """
    tokens = document_tokens(spark, folder).select("filtered")
    counts = tokens.select(F.explode("filtered").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("corpus_freq")
    )
    return counts.orderBy(F.col("corpus_freq").desc(), F.col("term").asc()).limit(VOCAB_SIZE)


def token_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of document length per archive.

    ``percentile_approx`` keeps a mergeable quantile sketch per archive, so a
    hot archive is summarised in every task before the shuffle.
    """
    tokens = document_tokens(spark, folder, "archive_id").select(
        "archive_id", F.size("filtered").cast("bigint").alias("n")
    )
    agg = tokens.groupBy("archive_id").agg(
        F.percentile_approx("n", list(QUANTILES), QUANTILE_ACCURACY).alias("values"),
        F.count(F.lit(1)).alias("n_docs"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    out = agg.select("archive_id", "n_docs", F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("e"))
    return out.select("archive_id", F.col("e.q").alias("q"), F.col("e.value").cast("bigint").alias("value"), "n_docs")



# -- reference SQL ----------------------------------------------------------------
#
# DuckDB statements that state the results of the jobs above exactly (ties in
# frequency broken by term, as the jobs do), over the tables registered as
# views under their own names.


def term_stats_ctes_sql(table: str = "archive_files") -> str:
    """Adds CTE ``stats``: corpus and document frequency of every term, and ``n``."""
    return f"""{documents_ctes_sql(table)},
  occ AS (SELECT file_id, unnest(filtered) AS term FROM docs),
  stats AS (SELECT term, count(*) AS corpus_freq, count(DISTINCT file_id) AS doc_freq FROM occ GROUP BY term),
  n AS (SELECT count(*) AS n_docs FROM docs)"""


def vocabulary_ctes_sql(vocab_size: int, min_df: int) -> str:
    """Adds CTE ``vocab``: the fitted vocabulary with ``term_idx``, ``n_docs`` and ``idf``."""
    return f"""{term_stats_ctes_sql()},
  ranked AS (
    SELECT *, row_number() OVER (ORDER BY corpus_freq DESC, term) - 1 AS term_idx
    FROM stats WHERE doc_freq >= {min_df}),
  vocab AS (
    SELECT term, term_idx::INT AS term_idx, corpus_freq, doc_freq, n_docs,
           ln((n_docs + 1.0) / (doc_freq + 1.0)) AS idf
    FROM ranked, n WHERE term_idx < {vocab_size})"""


def weights_ctes_sql() -> str:
    """Adds CTE ``weights``: tf, idf and tfidf per (document, vocabulary term)."""
    return f"""{vocabulary_ctes_sql(VOCAB_SIZE, MIN_DF)},
  weights AS (
    SELECT occ.file_id, occ.term, count(*) AS tf, any_value(vocab.idf) AS idf,
           count(*) * any_value(vocab.idf) AS tfidf
    FROM occ JOIN vocab ON occ.term = vocab.term GROUP BY occ.file_id, occ.term)"""


def grouped_label_sql(group_col: str, group_expr: str, where: str = "TRUE") -> str:
    """Per group: n_docs and the five rarest of its 100 most frequent terms."""
    return f"""
WITH {documents_ctes_sql()},
  g AS (SELECT {group_expr} AS {group_col}, file_id, filtered FROM docs WHERE {where}),
  occ AS (SELECT {group_col}, file_id, unnest(filtered) AS term FROM g),
  stats AS (
    SELECT {group_col}, term, count(*) AS corpus_freq, count(DISTINCT file_id) AS doc_freq
    FROM occ GROUP BY {group_col}, term),
  top AS (
    SELECT *, row_number() OVER (PARTITION BY {group_col} ORDER BY corpus_freq DESC, term) AS vrank
    FROM stats WHERE doc_freq >= 5),
  rare AS (
    SELECT *, row_number() OVER (PARTITION BY {group_col} ORDER BY doc_freq, corpus_freq DESC, term) AS rank
    FROM top WHERE vrank <= 100),
  labels AS (
    SELECT {group_col}, string_agg(' ' || term, '' ORDER BY rank) AS label
    FROM rare WHERE rank <= 5 GROUP BY {group_col}),
  sizes AS (SELECT {group_col}, count(*) AS n_docs FROM g GROUP BY {group_col})
SELECT sizes.{group_col}, n_docs, coalesce(label, '') AS label
FROM sizes LEFT JOIN labels ON sizes.{group_col} IS NOT DISTINCT FROM labels.{group_col}
"""


VOCABULARY_SQL = f"""WITH {vocabulary_ctes_sql(VOCAB_SIZE, MIN_DF)}
SELECT term, term_idx, corpus_freq, doc_freq FROM vocab"""

IDF_WEIGHTS_SQL = f"""WITH {vocabulary_ctes_sql(VOCAB_SIZE, MIN_DF)}
SELECT term, doc_freq, n_docs, idf FROM vocab"""

DOCUMENT_FREQUENCY_TABLE_SQL = f"WITH {term_stats_ctes_sql()} SELECT term, corpus_freq, doc_freq FROM stats"

TERM_COUNTS_SQL = f"WITH {weights_ctes_sql()} SELECT file_id, term, tf FROM weights"

TFIDF_SQL = f"WITH {weights_ctes_sql()} SELECT file_id, term, tfidf FROM weights"

FEATURE_SPACE_SQL = f"""WITH {weights_ctes_sql()}
SELECT docs.file_id, weights.term, coalesce(weights.tf, 0) AS tf, coalesce(weights.idf, 0.0) AS idf,
       coalesce(weights.tfidf, 0.0) AS tfidf
FROM docs LEFT JOIN weights ON docs.file_id = weights.file_id"""

TFIDF_TOP_TERMS_SQL = f"""WITH {weights_ctes_sql()},
  r AS (SELECT file_id, term, tfidf, row_number() OVER (PARTITION BY file_id ORDER BY tfidf DESC, term) AS rank
        FROM weights WHERE tfidf > 0)
SELECT file_id, rank::INT AS rank, term, tfidf FROM r WHERE rank <= {TOP_TERMS}"""

TOPIC_TERM_WEIGHTS_SQL = f"""WITH {vocabulary_ctes_sql(100, 5)}
SELECT term, corpus_freq, doc_freq, idf FROM vocab"""

TOPIC_TERM_RANKING_SQL = f"""WITH {vocabulary_ctes_sql(100, 5)}
SELECT term, row_number() OVER (ORDER BY doc_freq, corpus_freq DESC, term)::INT AS rank,
       doc_freq, corpus_freq, idf
FROM vocab"""

TOPIC_LABEL_SQL = f"""WITH {vocabulary_ctes_sql(100, 5)},
  r AS (SELECT term, row_number() OVER (ORDER BY doc_freq, corpus_freq DESC, term) AS rank FROM vocab)
SELECT coalesce(string_agg(' ' || term, '' ORDER BY rank), '') AS label, count(*)::INT AS n_terms
FROM r WHERE rank <= 5"""

TOPIC_LABELS_PER_ARCHIVE_SQL = f"""
WITH l AS ({grouped_label_sql("archive_id", "archive_id")})
SELECT l.archive_id, a.name, l.n_docs, l.label FROM l LEFT JOIN archives a ON l.archive_id = a.archive_id
"""

TOPIC_LABELS_PER_YEAR_SQL = grouped_label_sql("year", "year(modified_at)::INT", "modified_at IS NOT NULL")

VOCABULARY_PER_ARCHIVE_SQL = f"""
WITH {documents_ctes_sql()},
  occ AS (SELECT archive_id, file_id, unnest(filtered) AS term FROM docs),
  stats AS (
    SELECT archive_id, term, count(*) AS corpus_freq, count(DISTINCT file_id) AS doc_freq
    FROM occ GROUP BY archive_id, term),
  sizes AS (SELECT archive_id, count(*) AS n_docs FROM docs GROUP BY archive_id),
  top AS (
    SELECT *, row_number() OVER (PARTITION BY archive_id ORDER BY corpus_freq DESC, term) AS vrank
    FROM stats WHERE doc_freq >= {ARCHIVE_MIN_DF})
SELECT top.archive_id, term, corpus_freq, doc_freq, ln((n_docs + 1.0) / (doc_freq + 1.0)) AS idf
FROM top JOIN sizes ON top.archive_id IS NOT DISTINCT FROM sizes.archive_id
WHERE vrank <= {ARCHIVE_VOCAB_SIZE}
"""

TERM_COOCCURRENCE_SQL = f"""WITH {weights_ctes_sql()}
SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_docs
FROM weights a JOIN weights b ON a.file_id = b.file_id AND a.term < b.term
GROUP BY a.term, b.term"""

ARCHIVE_SIMILARITY_SQL = f"""WITH {weights_ctes_sql()},
  p AS (SELECT docs.archive_id, weights.term, sum(weights.tfidf) AS s
        FROM weights JOIN docs ON weights.file_id = docs.file_id
        WHERE docs.archive_id IS NOT NULL GROUP BY docs.archive_id, weights.term),
  nrm AS (SELECT archive_id, sqrt(sum(s * s)) AS nm FROM p GROUP BY archive_id HAVING sqrt(sum(s * s)) > 0),
  dots AS (SELECT x.archive_id AS archive_a, y.archive_id AS archive_b, sum(x.s * y.s) AS dot
           FROM p x JOIN p y ON x.term = y.term AND x.archive_id < y.archive_id GROUP BY 1, 2)
SELECT a.archive_id AS archive_a, b.archive_id AS archive_b,
       least(1.0, greatest(0.0, coalesce(dots.dot, 0.0) / (a.nm * b.nm))) AS similarity
FROM nrm a JOIN nrm b ON a.archive_id < b.archive_id
LEFT JOIN dots ON dots.archive_a = a.archive_id AND dots.archive_b = b.archive_id"""

APPROX_DOC_FREQ_SQL = f"WITH {term_stats_ctes_sql()} SELECT term, doc_freq FROM stats"

APPROX_TOP_TERMS_SQL = f"""WITH {term_stats_ctes_sql()}
SELECT term, corpus_freq FROM stats ORDER BY corpus_freq DESC, term LIMIT {VOCAB_SIZE}"""

CORPUS_PHRASES_SQL = f"""
WITH {documents_ctes_sql()},
newest AS ({READ_TEXT_CORPUS_SQL}),
pairs AS (
  SELECT newest.doc_id, words[i] AS first_word, words[i + 1] AS second_word
  FROM newest JOIN tok ON tok.file_id = newest.file_id, unnest(range(1, len(words))) AS places(i)),
kept AS (
  SELECT * FROM pairs
  WHERE first_word <> '' AND second_word <> ''
    AND first_word NOT IN (SELECT word FROM stop_words) AND second_word NOT IN (SELECT word FROM stop_words)),
counts AS (
  SELECT first_word, second_word, count(*) AS n_occurrences, count(DISTINCT doc_id) AS n_docs FROM kept GROUP BY ALL),
lifts AS (
  SELECT *, n_occurrences::DOUBLE * sum(n_occurrences) OVER ()
            / (sum(n_occurrences) OVER (PARTITION BY first_word) * sum(n_occurrences) OVER (PARTITION BY second_word)::DOUBLE) AS lift
  FROM counts)
SELECT first_word, second_word, n_occurrences, n_docs, lift FROM lifts WHERE n_docs >= 10 AND lift > 1
"""

ARCHIVE_SEARCH_INDEX_SQL = f"""
WITH {documents_ctes_sql()},
newest AS ({READ_TEXT_CORPUS_SQL}),
places AS (
  SELECT doc_id, unnest(words) AS term, generate_subscripts(words, 1) - 1 AS position
  FROM newest JOIN tok ON newest.file_id = tok.file_id)
SELECT term, doc_id, count(*)::BIGINT AS n_occurrences, list(position ORDER BY position) AS positions
FROM places, stop_list WHERE term <> '' AND NOT list_contains(stops, term) GROUP BY term, doc_id
"""
