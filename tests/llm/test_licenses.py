"""License matches against a look at every block of text."""

import random

from pyspark.sql import functions as F

from airlytics.llm import licenses
from airlytics.llm.licenses import Matcher, Template, split_words

TEMPLATES = (
    Template("p", "a b a", phrase=True),
    Template("q", "c d", phrase=True),
    Template("s", "a b c d e f g h"),
    Template("t", "b d i j"),
)


def _plain(text, contained):
    """Labels with a block of enough shared words, with the largest share; and all places of phrases."""
    words, labels, phrases = split_words(text), {}, []
    for label, wanted, phrase in TEMPLATES:
        template = wanted.split()
        if phrase:
            n = len(template)
            phrases += [(label, i) for i in range(len(words) - n + 1) if words[i : i + n] == template]
            continue
        size = int(1.25 * len(template))
        blocks = [words[i : i + size] for i in range(max(1, len(words) - size + 1))]
        share = max(len(set(block) & set(template)) for block in blocks) / len(set(template))
        if share >= contained:
            labels[label] = share
    return labels, sorted(phrases)


def test_matches_equal_a_look_at_every_block():
    rng = random.Random(2)
    frequency = {word: rng.randint(0, 50) for word in "abcdefghij"}
    matcher = Matcher(TEMPLATES, frequency, 0.75)
    hits = 0
    for _ in range(3000):
        text = " ".join(rng.choice("abcdefghijxyz") for _ in range(rng.randint(0, 60)))
        n, matches = matcher.find(text)
        best = {}
        for m in matches:
            if not m.phrase:
                best[m.label] = max(m.share, best.get(m.label, 0))
        assert (best, sorted((m.label, m.first) for m in matches if m.phrase)) == _plain(text, 0.75)
        assert n == len(text.split())
        hits += len(best)
    assert hits > 100


def test_licenses_of_texts(spark):
    texts = {
        1: "Released under the MIT License. Really, under the MIT-License!",
        2: "This work is licensed under the GNU General Public License, version 3.",
        3: "The license of this text is unknown, version 3.",
        4: None,
        5: "",
        6: "filler " * 20000 + "Licensed under CC BY-NC 4.0.",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, found string")
    scan = licenses.license_matches(docs)
    rows = docs.select("doc_id", scan("text").alias("got")).select("doc_id", "got.n_words", F.col("got.matches").alias("m"))
    found = {r.doc_id: (r.n_words, [(m.label, m.first) for m in r.m]) for r in rows.collect()}
    assert found == {
        1: (10, [("mit", 1), ("mit", 6)]), 2: (12, [("gpl-3", 3)]), 3: (9, []), 4: (0, []), 5: (0, []),
        6: (20007, [("cc-by-nc", 20002)]),
    }
    assert docs.limit(0).select(licenses.license_matches(docs.limit(0))("text")).collect() == []
