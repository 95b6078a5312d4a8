"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it
are the context, and only that reply is trained on.  A conversation that does
not end with an assistant turn gives one more example without a trained part, so
that no turn is lost.

Turns are written between markers.  A text may itself hold markers or control
strings of common chat templates; they get a backslash inside, which a tokenizer
no longer reads as a control string, and which :func:`unescape` removes again.
A control string that already holds backslashes gets one more, so the original
text can always be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictree.llm.columns import let

START = "<|im_start|>"
END = "<|im_end|>\n"
# The control strings are <|...  <s>  </s>  [INST]  [/INST]; the backslash goes behind the first character.
_ESCAPE = r"(?<=<)(?=\\*(?:\||/?s>))|(?<=\[)(?=\\*/?INST\])"
_UNESCAPE = r"(?<=<)\\(?=\\*(?:\||/?s>))|(?<=\[)\\(?=\\*/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash into every control string of a text."""
    return F.regexp_replace(text, _ESCAPE, r"\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _UNESCAPE, "")


def _role_line(role: Column) -> Column:
    """A role on one line: backslashes and line breaks are written as two characters."""
    role = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return escape(role)


def _plain_role(line: Column) -> Column:
    """Undo :func:`_role_line`."""
    between = F.split(unescape(line), r"\\\\")
    return F.array_join(F.transform(between, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per training example: (conv_id, example, text, target_start, target_chars).

    ``turns`` has the columns conv_id, turn, role and text; others are ignored.
    ``example`` counts the examples of a conversation from 1.  The trained part of
    ``text`` is the ``target_chars`` code points from ``target_start`` on, counted
    from 1; an example that only keeps the turns after the last reply has 0 of them.

    Turns are ordered by turn, role and text, nulls first; repeated rows are
    repeated turns.  A null role or text counts as empty, and rows without a conv_id
    form one conversation.  An empty table gives an empty result.  Since a reply's
    context is its whole conversation, a conversation must fit into one task.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    convs = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    convs = convs.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == "assistant").alias("reply"),
        F.transform(
            "turns", lambda t: F.concat(F.lit(START), _role_line(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(END))
        ).alias("parts"),
        F.transform("turns", lambda t: F.length(escape(t["text"]))).alias("chars"),
    )
    # An example ends at each reply and at the last turn.
    ends = F.filter(
        F.sequence(F.lit(1), F.size("parts")),
        lambda i: (i == F.size("parts")) | F.element_at("reply", i),
    )
    examples = convs.select("conv_id", "reply", "parts", "chars", F.posexplode(ends).alias("example", "last"))
    examples = examples.select(
        "conv_id",
        (F.col("example") + 1).alias("example"),
        F.array_join(F.slice("parts", F.lit(1), F.col("last")), "").alias("text"),
        F.when(F.element_at("reply", F.col("last")), F.element_at("chars", F.col("last")))
        .otherwise(0)
        .alias("target_chars"),
        F.element_at("chars", F.col("last")).alias("last_chars"),
    )
    return examples.select(
        "conv_id",
        "example",
        "text",
        (F.length("text") - len(END) - F.col("last_chars") + 1).alias("target_start"),
        "target_chars",
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), in order."""
    parts = F.filter(F.split(text, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.transform(
        parts,
        lambda part: let(
            F.substring_index(part, "\n", 1),
            lambda role: F.struct(
                _plain_role(role).alias("role"),
                unescape(
                    F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
                ).alias("text"),
            ),
        ),
    )


def training_digest(examples: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text, one row per conversation.

    Columns: conv_id, n_turns, turns_sha256 (role, line break, text and line break of
    every turn), loss_chars and loss_sha256 (all trained text in order) and
    formatted_chars (over all examples of the conversation).
    """
    target = unescape(F.substring(F.col("text"), F.col("target_start"), F.col("target_chars")))
    convs = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", target.alias("target")))).alias("targets"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
    )
    convs = convs.select(
        "conv_id",
        read_turns(F.col("longest")).alias("turns"),
        F.array_join(F.transform("targets", lambda t: t["target"]), "").alias("loss"),
        "formatted_chars",
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return convs.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """What the formatted conversations of a folder hold, one row per conversation."""
    return training_digest(format_conversations(spark.read.parquet(f"{folder}/conversations.parquet")))
