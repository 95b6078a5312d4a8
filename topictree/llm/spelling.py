"""Groups of spelling variants: words one edit apart, found by walking a trie held in tables.

Two words are near if inserting, deleting or replacing one letter turns one into the
other.  All words together form a trie: a node is a prefix, an edge leads from it to a
prefix one letter longer.  A frontier of states (word, position, node, edits) walks the
trie level by level, each level being one join with that level's edges.  A state without
an edit stands on the word's own path.  It may replace or leave out one letter and must
then match the rest of the word letter by letter.

* No state branches near the root, where every letter has an edge.  An edit in the second
  half of a word is looked for from the front, one in the first half in the trie of the
  reversed words, so at least half of a word has matched before it may change.
* Each edge holds 64 bits that say which endings lie below it.  A state whose own ending
  is not among them ends at once.
* An edge with one word below it ends the walk: only that word is left to compare.
* Insertions need no states, being deletions seen from the longer word.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictree.session import cut_lineage

LETTER_RUNS = r"[A-Za-zÀ-ÿ]+"
# Longer words are compared without a walk, whose number of joins grows with their length.
LONG = 32


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters of a text, with A-Z in lower case; none for a null text."""
    runs = F.regexp_extract_all(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(LETTER_RUNS), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def _node(text: Column, depth: Column, back: Column) -> Column:
    """The trie node of a text's first ``depth`` letters."""
    return F.xxhash64(text.substr(F.lit(1), depth), back)


def _letter(text: Column, at: Column) -> Column:
    """The letter after the first ``at``; empty behind the end."""
    return text.substr(at + 1, F.lit(1))


def _ending_bit(text: Column, at: Column) -> Column:
    """One of 64 bits for what follows a text's first ``at`` letters."""
    ending = F.xxhash64(text.substr(at + 1, F.char_length(text)))
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(ending, F.lit(64)).cast("int"))


def _first_edit(size: Column, back: Column) -> Column:
    """How many letters of a word must match before its first edit."""
    half = F.floor(size / 2).cast("int")
    return F.when(back, size - half).otherwise(half)


def _near_long_words(words: DataFrame) -> DataFrame:
    """Pairs of near words among long ones, by what is left of them without each of their letters.

    Walking them letter by letter would take as many joins as they have letters.
    """
    word, at = F.col("word"), F.col("at")
    shorter = words.withColumn("at", F.explode(F.sequence(F.lit(0), F.char_length(word) - 1)))
    # Of equal letters in a row, the last one is left out.
    shorter = shorter.where(_letter(word, at) != _letter(word, at + 1))
    rest = F.concat(word.substr(F.lit(1), at), word.substr(at + 2, F.char_length(word)))
    shorter = shorter.select("word", "n", "at", F.xxhash64(rest).alias("rest"))
    # A replaced letter leaves equal rests at one place; a word may also be the rest of a longer one.
    whole = words.select("word", "n", F.lit(-1).alias("at"), F.xxhash64("word").alias("rest"))
    others = shorter.union(whole).select(F.col("word").alias("near"), F.col("n").alias("near_n"), "at", "rest")
    shorter = shorter.withColumn("at", F.explode(F.array("at", F.lit(-1))))
    pairs = shorter.join(others, ["rest", "at"]).where("word != near").select("word", "n", "near", "near_n")
    return pairs.where(F.levenshtein("word", "near", 1) == 1)


def near_words(counted: DataFrame) -> DataFrame:
    """All pairs of near words, each in both directions: (word, near, near_n).

    ``counted`` has one row per word: word and n.  The number of joins grows with the
    length of the words up to LONG, not with their number.
    """
    text, back, at, size = F.col("text"), F.col("back"), F.col("at"), F.col("size")
    both = F.explode(F.array(F.lit(False), F.lit(True))).alias("back")
    sides = counted.where(F.char_length("word") <= LONG).select("word", "n", both)
    sides = sides.select(F.when(back, F.reverse("word")).otherwise(F.col("word")).alias("text"), "n", "back")
    sides = cut_lineage(sides.withColumn("size", F.char_length("text")))
    first, last = sides.agg(F.min(_first_edit(size, back)), F.max("size")).first()
    state = ["text", "n", "back", "at", "node", "edits"]
    frontier = counted.sparkSession.createDataFrame([], "text string, n long, back boolean, at int, node long, edits int")
    ended = []
    for depth in range(first or 0, (last or -1) + 1):
        here = sides.where((_first_edit(size, back) <= depth) & (size >= depth)).withColumn("at", F.lit(depth))
        here = here.withColumn("node", _node(text, at, back)).withColumn("edits", F.lit(0)).select(state)
        edges = here.groupBy(F.col("node").alias("start"), _letter(text, at).alias("letter")).agg(
            F.min(_node(text, at + 1, back)).alias("next"),
            F.bit_or(_ending_bit(text, at + 1)).alias("endings"),
            F.count("*").alias("words_below"),
            F.min(F.xxhash64("text", "back")).alias("end"),
        )
        own, following = _letter(text, at), _letter(text, at + 1)

        def leads_on(after: int) -> Column:
            return F.col("endings").bitwiseAND(_ending_bit(text, at + after)) != 0

        matches = (F.col("edits") == 1) & (F.col("letter") == own) & leads_on(1)
        # Of two words that differ in one letter, the one with the smaller letter finds the other.
        replaces = (F.col("edits") == 0) & (own != "") & (F.col("letter") > own) & leads_on(1)
        # Of equal letters in a row, the last one is left out.
        leaves_out = (F.col("edits") == 0) & (own != following) & (F.col("letter") == following) & leads_on(2)
        moves = F.array_compact(F.array(F.when(matches | replaces, at + 1), F.when(leaves_out, at + 2)))
        moved = frontier.union(here).join(edges, (F.col("node") == F.col("start")) & (matches | replaces | leaves_out))
        moved = cut_lineage(
            moved.select("text", "n", "back", F.explode(moves).alias("at"), F.col("next").alias("node"), "words_below", "end")
        )
        ended.append(moved.where("words_below = 1").select("text", "n", "back", "end"))
        frontier = moved.where("words_below > 1").withColumn("edits", F.lit(1)).select(state)
    pairs = _near_long_words(counted.where(F.char_length("word") >= LONG))
    if ended:
        words = sides.select(F.xxhash64("text", "back").alias("end"), F.col("text").alias("other"), F.col("n").alias("near_n"))
        walked = reduce(DataFrame.union, ended).join(words, "end").where(F.levenshtein("text", "other", 1) == 1)
        word, near = (F.when(back, F.reverse(c)).otherwise(F.col(c)) for c in ("text", "other"))
        pairs = pairs.union(walked.select(word.alias("word"), "n", near.alias("near"), "near_n"))
    swapped = pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select("word", "near", "near_n").union(swapped).distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """Where a word's chain of forms ends: (word, root), for the words that have a form."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", "further", "root"))
        if roots.where("further IS NOT NULL").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Group the spellings of words: (word, form, root, n, n_near, form_n).

    ``words`` has one row per occurrence, in the column word; null and other columns are
    left out.  Words of at least ``least_length`` code points and ``least_count``
    occurrences are returned.  ``form`` is the near word with the most occurrences, the
    first in code-point order among equals, if it has at least ``times`` as many as the
    word itself.  ``root`` is where following the forms ends, the word itself if it has
    none.  An empty table gives an empty result.
    """
    counted = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = cut_lineage(counted.where(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    rows = counted.join(near, "word", "left")
    usual = -F.col("best.rank") >= times * F.col("n")
    rows = cut_lineage(
        rows.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"),
            F.when(usual, -F.col("best.rank")).alias("form_n"),
        )
    )
    rows = rows.join(_last_forms(rows.where("form IS NOT NULL")), "word", "left")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
