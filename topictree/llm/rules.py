"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements and
one integer whose bits say which rules failed.  A policy is a versioned set of
rules, held as a mask: a document passes it if none of the mask's bits is set.
Policies are applied, compared and ablated on the ledger alone, without reading
a text again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictree.llm.columns import SPACES, let, without, words

WINDOW = 8

# A rule's place in this list is its bit.  Stored ledgers keep their meaning as
# long as rules are only added at the end.  The conditions are SQL over the
# measurements and say when a document fails.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    ("many_symbols", "n_symbols > 0.1 * n_words"),
    ("duplicate_lines", "n_dup_lines > 0.3 * n_lines"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 15 * n_words"),
    ("shouting", "n_capitals > 0.5 * word_chars"),
)

# Policies are never changed once data was filtered with them; a change is a new version.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "many_symbols", "duplicate_lines"),
    "v2": tuple(name for name, _ in RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def _repeat_words(tokens: Column) -> Column:
    """Words that lie in a window of WINDOW words which the text has more than once."""
    starts = F.sequence(F.lit(1), F.size(tokens) - WINDOW + 1)

    def covered(hashes: Column) -> Column:
        # Equal windows are neighbours after sorting by (hash, place).
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(
            by_hash,
            lambda s: F.filter(
                F.transform(
                    s,
                    lambda x, k: F.when(
                        (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"]
                    ),
                ),
                lambda i: i.isNotNull(),
            ),
        )
        # Windows in order of place; each adds the words behind the end of those before it.
        return F.aggregate(
            F.sort_array(repeats),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(
                (i + WINDOW).alias("end"), (acc["n"] + i + WINDOW - F.greatest(acc["end"], i)).alias("n")
            ),
            lambda acc: acc["n"],
        )

    def windows(w: Column) -> Column:
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + (k - 1)) for k in range(WINDOW)]))

    hashed = let(F.transform(tokens, lambda t: F.xxhash64(t)), windows)
    count = let(
        hashed, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))
    )
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(count)


def measure(docs: DataFrame) -> DataFrame:
    """Add the measurements of every text, as longs.

    n_words; word_chars (code points in words); n_symbols (characters of
    ``#*$%&|<>``); n_lines (lines with a word) and n_dup_lines (those equal to an
    earlier line); n_repeat_words (words in passages of 8 words that the text has
    more than once); n_capitals (upper-case letters).  A null text measures as empty.
    Input columns of these names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]
    docs = without(docs, *names)
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACES, "")) > 0)

    def values(w: Column) -> Column:
        return F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            _repeat_words(w).alias("n_repeat_words"),
        )

    measured = docs.select(
        F.struct("*").alias("doc"),
        let(words(text), values).alias("m"),
        let(
            lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))
        ).alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("n_capitals"),
    )
    columns = {
        "n_words": F.col("m.n_words"),
        "word_chars": F.col("m.word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.col("lines.n"),
        "n_dup_lines": F.col("lines.n") - F.col("lines.distinct"),
        "n_repeat_words": F.col("m.n_repeat_words"),
        "n_capitals": F.col("n_capitals"),
    }
    return measured.select("doc.*", *[c.cast("long").alias(n) for n, c in columns.items()])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and ``failed_rules``, the bits of the rules it fails.

    ``docs`` needs a column text; the others are kept, except for text itself.  Empty
    and null texts fail the rule on few words only.  An empty table gives an empty
    ledger.
    """
    bits = [F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, (_, rule) in enumerate(RULES)]
    measured = without(measure(without(docs, "failed_rules")), "text")
    return measured.withColumn("failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failed_rules").bitwiseAND(policy_mask(policy)) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy removes: (rule, n_failed, n_only).

    ``n_failed`` documents fail the rule, and ``n_only`` of them fail no other rule of
    the policy, so they would come back without it.  One pass counts the documents of
    each combination of bits; everything else is worked out from these counts.
    """
    mask = policy_mask(policy)
    combos = ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    rules = [(bit, name) for bit, (name, _) in enumerate(RULES) if mask >> bit & 1]
    rule = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << b).alias("bit")) for b, n in rules]))
    return (
        combos.select("bits", "n", rule.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements and verdict under the newest policy."""
    ledger = rule_ledger(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        passes("v2").alias("kept"),
        "failed_rules",
    )
