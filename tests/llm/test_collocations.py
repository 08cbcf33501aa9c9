"""Phrases, their counts and their order against a plain count of all texts."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from airlytics.llm import collocations


def _plain(rows, least, top):
    """All phrases counted one by one."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        hidden = {
            p[i : i + size]
            for p, c in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
            if c >= frequent[p[i : i + size]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in hidden:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r, n))
        result += [
            (lang, rank, p.decode(), -a, l, r, n, -score)
            for rank, (score, a, p, l, r, n) in enumerate(sorted(scored)[:top], 1)
        ]
    return sorted(result)


def _made_up_rows():
    rng = random.Random(5)
    words = ["the", "The", "cat", "sat", "é", "on", "a", "mat", "x y"]
    rows = []
    for _ in range(300):
        parts = [rng.choice(words) + rng.choice([" "] * 8 + [", ", "\t", "\n", ". ", "  "]) for _ in range(rng.randint(0, 40))]
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(parts)))
    return rows + [("en", None), ("en", ""), ("en", " . "), ("fr", "hot " * 3000), ("en", "kept together here. " * 30)]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 2000)
    rows = _made_up_rows()
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, f long, shard long").repartition(5)
    found = collocations.collocations(docs, least=20, top=25)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == _plain(rows, 20, 25)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(empty).collect() == []


def test_index_steps_to_both_sides():
    index = collocations.FmIndex(np.array([1, 2, 1, 2, 3, 0, 2, 1, 0]))
    found = {tuple(p): c for phrases, counts in index.phrases(3) for p, c in zip(phrases.tolist(), counts.tolist())}
    assert found == {(1, 2): 2, (2, 1): 2, (2, 3): 1, (1, 2, 1): 1, (2, 1, 2): 1, (1, 2, 3): 1}


def test_frequent_pairs_of_many_shards_need_little_memory():
    rng = np.random.default_rng(1)
    lists = [np.unique(rng.integers(1, 3_000_000, 600_000).astype(np.uint64)) for _ in range(4)]
    table = pa.table({
        "shard": pa.array(range(4), pa.int64()), "pairs": pa.array([x.tobytes() for x in lists], pa.binary()),
        "counts": pa.array([np.ones(len(x), np.uint32).tobytes() for x in lists], pa.binary()),
    })
    tracemalloc.start()
    chosen = collocations._frequent_pairs(3)(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    pairs, times = np.unique(np.concatenate(lists), return_counts=True)
    for x, found in zip(lists, chosen["frequent"].to_pylist()):
        assert np.array_equal(np.frombuffer(found, np.uint64), np.intersect1d(x, pairs[times >= 3]))
    assert peak < 2 * table.nbytes, peak


def test_a_range_of_pairs_is_no_larger_than_a_shard():
    for shards in (1, 10, 41, 1000):
        words = shards * collocations.SHARD_WORDS - 1
        assert words / collocations._ranges(words) <= collocations.SHARD_WORDS
