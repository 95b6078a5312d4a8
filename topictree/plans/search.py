"""Finding files by their words, and words by their spelling.

Word searches read the position index of :func:`topictree.plans.terms.archive_search_index`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topictree.functions.text import clean_text, tokenize
from topictree.plans.corpus import archive_files
from topictree.plans.terms import ARCHIVE_SEARCH_INDEX_SQL, TOPIC_LABELS_PER_ARCHIVE_SQL
from topictree.plans.terms import archive_search_index, topic_labels_per_archive
from topictree.sources import files as src

BEST = 10
# How soon further occurrences of a word stop counting, and how much long files are held back (BM25).
SATURATION = 1.2
LENGTH_SHARE = 0.75
# A misspelling is at least so many times rarer than the word it stands for.
TIMES_RARER = 10


def best_matches(index: DataFrame, searches: DataFrame, best: int = BEST) -> DataFrame:
    """The documents that match each search best: ``(search_id, rank, doc_id, score)``.

    ``index`` has a row per word and document (term, doc_id, n_occurrences); ``searches``
    has a row per search and word (search_id, term).  Documents are scored by BM25 and
    ranked by score, equal ones (to nine digits) by doc_id.  Only the searched words'
    rows leave the index, and each task keeps its own best rows before they are ranked.
    """
    sizes = index.groupBy("doc_id").agg(F.sum("n_occurrences").alias("size"))
    total = sizes.agg(F.count("*").alias("n_docs"), F.avg("size").alias("mean_size"))
    hits = index.join(searches.select("term").distinct(), "term", "left_semi").select("term", "doc_id", "n_occurrences")
    held = hits.groupBy("term").agg(F.count("*").alias("held_by"))
    rarity = F.log(1 + (F.col("n_docs") - F.col("held_by") + 0.5) / (F.col("held_by") + 0.5))
    # One row per searched word.
    words = held.crossJoin(F.broadcast(total)).select("term", "mean_size", rarity.alias("rarity"))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("size") / F.col("mean_size"))
    weight = F.col("rarity") * (SATURATION + 1) * F.col("n_occurrences") / (F.col("n_occurrences") + damping)
    weighted = hits.join(sizes, "doc_id").join(words, "term").select("term", "doc_id", weight.alias("weight"))
    scores = weighted.join(searches, "term").groupBy("search_id", "doc_id").agg(F.sum("weight").alias("score"))
    order = Window.partitionBy("search_id").orderBy(F.round("score", 9).desc(), "doc_id")
    ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("search_id", "rank", "doc_id", "score")


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best files of the whole archive for the words of each archive's topic label."""
    words = F.array_sort(F.array_remove(F.split("label", " "), ""))
    labels = topic_labels_per_archive(spark, folder).select("archive_id", words.alias("words"))
    labels = labels.select("archive_id", F.array_join("words", " ").alias("search"), "words")
    # Archives with equal labels share one search.
    searches = labels.select(F.col("search").alias("search_id"), F.explode("words").alias("term")).distinct()
    found = best_matches(archive_search_index(spark, folder), searches)
    rows = labels.join(found, F.col("search") == F.col("search_id"))
    return rows.select("archive_id", "search", "rank", "doc_id", "score")


def _spellings(term: Column) -> Column:
    """Keys that a term shares with the terms one slip away: structs of (key, role).

    Terms meet under a key if they differ in one letter at one place (role 0), in the order
    of two neighbouring letters (role 0), or if one is the other (role 1) without a letter
    (role 2).
    """

    def row(kind: str, at: Column, rest: Column, role: int) -> Column:
        return F.struct(F.concat(F.lit(kind), at.cast("string"), F.lit(":"), rest).alias("key"), F.lit(role).alias("role"))

    def part(first: Column, size: Column | int) -> Column:
        return term.substr(first, F.lit(size) if isinstance(size, int) else size)

    length = F.length(term)
    places = F.sequence(F.lit(1), length)
    without = F.transform(places, lambda i: F.struct(i.alias("i"), F.concat(part(F.lit(1), i - 1), part(i + 1, length)).alias("rest")))
    replaced = F.transform(without, lambda w: row("r", w["i"], w["rest"], 0))
    longer = F.transform(F.array_distinct(F.transform(without, lambda w: w["rest"])), lambda w: row("d", F.lit(0), w, 2))
    pairs = F.filter(places, lambda i: (i < length) & (part(i, 1) != part(i + 1, 1)))
    swapped = F.transform(
        pairs,
        lambda i: row(
            "s",
            i,
            F.concat(
                part(F.lit(1), i - 1),
                F.least(part(i, 1), part(i + 1, 1)),
                F.greatest(part(i, 1), part(i + 1, 1)),
                part(i + 2, length),
            ),
            0,
        ),
    )
    return F.concat(replaced, longer, swapped, F.array(row("d", F.lit(0), term, 1)))


def likely_misspellings(counts: DataFrame, times: int = TIMES_RARER) -> DataFrame:
    """Terms one slip away from a term at least ``times`` as frequent: ``(variant, likely_term, variant_freq, likely_freq)``.

    ``counts`` has a row per term (term, freq).  A slip inserts, deletes or replaces a
    letter or swaps two neighbours.  Terms meet by equality on what a slip leaves
    unchanged, so few terms share a key and no two are compared for nothing.
    """
    keys = counts.select("term", "freq", F.inline(_spellings(F.col("term"))))
    usual = keys.select("key", F.col("term").alias("likely_term"), F.col("freq").alias("likely_freq"), F.col("role").alias("other"))
    fits = ((F.col("role") == 0) & (F.col("other") == 0)) | (F.col("role") + F.col("other") == 3)
    pairs = keys.join(usual, "key").where(fits & (F.col("likely_freq") >= times * F.col("freq")))
    best = F.min(F.struct((-F.col("likely_freq")).alias("rank"), "likely_term")).alias("best")
    found = pairs.groupBy(F.col("term").alias("variant"), F.col("freq").alias("variant_freq")).agg(best)
    return found.select("variant", "best.likely_term", "variant_freq", (-F.col("best.rank")).alias("likely_freq"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of the archive that look like misspellings of a far more frequent term."""
    # Cleaned on the scan's partitions, before each path's newest version is chosen.
    files = archive_files(spark, folder).withColumn("content", clean_text("content"))
    terms = src.read_text_corpus(files).select(F.explode(tokenize("text")).alias("term")).where("term != ''")
    return likely_misspellings(terms.groupBy("term").agg(F.count("*").alias("freq")))


# -- reference SQL ----------------------------------------------------------------

RANKED_SEARCH_SQL = f"""
WITH labels AS ({TOPIC_LABELS_PER_ARCHIVE_SQL}),
postings AS ({ARCHIVE_SEARCH_INDEX_SQL}),
searches AS (SELECT archive_id, list_sort(list_filter(string_split(label, ' '), lambda w: w <> '')) AS words FROM labels),
sizes AS (SELECT doc_id, sum(n_occurrences) AS size FROM postings GROUP BY doc_id),
total AS (SELECT count(*) AS n_docs, avg(size) AS mean_size FROM sizes),
held AS (SELECT term, count(*) AS held_by FROM postings GROUP BY term),
scores AS (
  SELECT archive_id, array_to_string(words, ' ') AS search, doc_id,
         sum(ln(1 + (n_docs - held_by + 0.5) / (held_by + 0.5)) * 2.2 * n_occurrences
             / (n_occurrences + 0.3 + 0.9 * size / mean_size)) AS score
  FROM (SELECT archive_id, words, unnest(words) AS term FROM searches)
  JOIN postings USING (term) JOIN held USING (term) JOIN sizes USING (doc_id), total GROUP BY ALL)
SELECT archive_id, search, row_number() OVER (PARTITION BY archive_id ORDER BY round(score, 9) DESC, doc_id) AS rank, doc_id, score
FROM scores QUALIFY rank <= {BEST}
"""
