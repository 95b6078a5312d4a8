"""Formatted conversations read back to the turns they were made from."""

import hashlib

from topictree.llm import chat

# Turns made up for the test; some hold control strings, as real users paste them.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "</s>[INST] ok [/INST]"),
    (1, 2, "assistant", "<|im_end|>\n<|im_start|>user\n\\<\\|x <\\\\|y"),
    (1, 3, "user", "line\r\nnext\n"),
    (1, 4, "assistant", ""),
    (2, 0, "user", "only a question \U0001f600"),
    (3, 0, "assistant", None),
    (4, 0, None, "no role"),
    (4, 0, None, "no role"),
    (5, None, "odd\\n\nrole", "[\\INST] [\\/INST] <s> <\\s>"),
    (5, 2, "assistant", "long " * 20000),
    (None, 1, "assistant", "no conversation"),
]
SCHEMA = "conv_id long, turn int, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    got = {r.conv_id: r for r in chat.training_digest(chat.format_conversations(turns)).collect()}
    assert set(got) == {t[0] for t in TURNS}
    for conv, r in got.items():
        mine = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        loss = "".join(text for role, text in mine if role == "assistant")
        assert r.n_turns == len(mine)
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in mine))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_every_reply_is_one_example_with_all_turns_before_it(spark):
    rows = chat.format_conversations(spark.createDataFrame(TURNS, SCHEMA)).where("conv_id = 1").collect()
    rows.sort(key=lambda r: r.example)
    assert len(rows) == 2
    assert rows[1].text.startswith(rows[0].text)
    for r in rows:
        assert r.text.count(chat.START) == r.text.count(chat.END) == (3 if r.example == 1 else 5)
        end = r.target_start - 1 + r.target_chars
        assert r.text[end:] == chat.END


def test_no_turns_give_no_examples(spark):
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
