"""Licence notices against a plain comparison with every template."""

import re

from topictree.llm.licenses import TEMPLATES, find_licenses

MIT = TEMPLATES["MIT"][2]
GPL = TEMPLATES["GPL-3.0"][1]
# Texts made up for the test around real notices.
TEXTS = [
    None,
    "",
    "Nothing but prose about a licence that nobody has read.",
    "A poem.\nLICENSED under the MIT license\nThe end.",
    "/* " + MIT[:200] + "\n   " + MIT[200:] + " */\n\nint main() {}",
    "Licensed under CC BY-SA 4.0.\nReleased under the MIT License.",
    "Licensed under the Apache License, Version 2.0.\n" * 3000,
    "work is licensed under the GNU General Public License version 3 or so",
    "Copyright 2021 Jane Doe. Released under the MIT License.",
    "# Copyright 2021 Jane Doe\n#\n# " + MIT[:200] + "\n# " + MIT[200:] + "\n#\n# The above notice stays.\nimport os",
    "/*\n * This file is part of a game.\n *\n * " + GPL[:90] + "\n * " + GPL[90:] + "\n *\n * It comes without warranty.\n */",
    "one long line " * 500 + TEMPLATES["Apache-2.0"][1] + " and more of it" * 500,
]


def pair_list(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def pairs(text):
    return set(pair_list(text))


def runs(text, template):
    """Every run as long as the template, from its first to its last pair of the template."""
    found, known, length = pair_list(text), pairs(template), len(pair_list(template))
    for i, pair in enumerate(found):
        if pair in known:
            run = found[i : i + length]
            while run[-1] not in known:
                run.pop()
            yield frozenset(run)


def compared(text):
    passages = (text or "").split("\n") + re.split(r"\n\s*\n", text or "")
    found = {}
    for name, templates in TEMPLATES.items():
        for t in templates:
            a = pairs(t)
            for b in {frozenset(pairs(p)) for p in passages} | set(runs(text or "", t)):
                dice = 2 * len(a & b) / (len(a) + len(b))
                if dice >= 0.8:
                    found[name] = max(dice, found.get(name, 0))
    return sorted(found.items(), key=lambda f: (-f[1], f[0]))


def test_licences_equal_a_plain_comparison(spark):
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(TEXTS)], "doc_id long, text string, LICENSE string")
    rows = find_licenses(docs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = compared(TEXTS[r.doc_id])
        assert [(x["license"], x["dice"]) for x in r.licenses] == want
        assert (r.license, r.license_dice) == (want[0] if want else (None, None))
    assert {r.license for r in rows} == {None, "MIT", "CC-BY-SA-4.0", "Apache-2.0", "GPL-3.0"}
    assert find_licenses(docs.limit(0)).collect() == []


def test_notices_within_other_text_are_found(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS[-4:])), "doc_id long, text string")
    found = {r.doc_id: r.license for r in find_licenses(docs).collect()}
    assert found == {0: "MIT", 1: "MIT", 2: "GPL-3.0", 3: "Apache-2.0"}
