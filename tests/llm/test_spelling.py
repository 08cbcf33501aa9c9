"""Spelling variants against a comparison of every word with every other."""

import random

from airlytics.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def _plain(words):
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {}
    for w, partners in near.items():
        best = min(partners, key=lambda v: (-words[v], v.encode()), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), n, len(near[w]), form[w] and words[form[w]]) for w, n in words.items()}


def test_variants_equal_a_full_comparison(spark):
    rng = random.Random(3)
    words = {}
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(1, 10)))
        for _ in range(6):
            words[word] = 10 ** rng.randint(0, 6) * rng.randint(1, 9)
            at = rng.randint(0, len(word))
            word = word[:at] + rng.choice(["", "a", "b", "é"]) + word[at + rng.randint(0, 1) :] or "a"
    frame = spark.createDataFrame([(w, n, "x") for w, n in words.items()] + [(None, 5, "x")], "word string, n long, near string")
    found = {row.word: tuple(row)[1:] for row in spelling.spelling_variants(frame).collect()}
    assert found == _plain(words)


def test_empty_vocabulary(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
