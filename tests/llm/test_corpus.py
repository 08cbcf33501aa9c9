"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, URLs and messages here are made up for the tests.
"""

import base64
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from airlytics.llm import (
    byte_bpe,
    language_id,
    link_trust,
    mixing,
    neighbours,
    quality,
    quotations,
    sampling,
    simhash,
    suffix_tree,
    weighted_sampling,
)
from airlytics.llm.components import connected_components

SYLLABLES = {"en": "th ing er an on re ha".split(), "de": "sch ung ein ver ä ß keit".split()}


def made_up_text(rng, lang="en", words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    rows = [made_up_text(rng, "de" if i % 3 else "en", rng.randint(1, 60)) for i in range(80)]
    long_text = made_up_text(rng, "en", 20_000)
    odd = [None, "", "  \t\n", "a", "A b  c\n\n d", "12 34 !!", "日本語 テキスト", rows[0], rows[0] + " x", long_text]
    return rows + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with odd texts, a null source, and columns whose names clash with results."""
    rows = [(i, t, "de" if i % 3 else "en", None if i % 7 == 0 else f"s{i % 4}", 1.0, "x") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, score double, fingerprint string"
    return spark.createDataFrame(rows, schema).repartition(3)


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    exact = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode, decode = byte_bpe.codec(spark, path)
    coded = docs.select("text", encode("text").alias("ids")).withColumn("back", decode("ids"))
    for row in coded.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == exact.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")
    assert docs.limit(0).select(encode("text")).count() == 0


def test_perfect_hash_finds_every_key_in_as_many_slots():
    keys = [str(i).encode() for i in range(5000)]
    lookup = byte_bpe.PerfectHash(keys)
    assert [lookup(key) for key in keys] == list(range(5000))
    assert len(lookup.slots) == 5000


def test_mixing_meets_targets_and_repeats_itself(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 50), "big" if i % 3 == 0 else rng.choice(["a", "b", None])) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9999, "w " * 5000, "a"), (10000, None, "a")], "doc_id long, text string, source string")
    mixed = mixing.mix_documents(docs).toPandas()
    assert len(mixed) == 3002
    assert (mixed.taken <= 2 * mixed["size"]).all() and (mixed.taken % mixed["size"].clip(lower=1) == 0).all()
    by_source = mixed.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert (by_source.index == by_source["size"]).all()
    assert (abs(by_source.taken - by_source.target) <= 60).all()
    assert by_source.target.sum() == pytest.approx(1.5 * by_source["size"].sum())
    again = mixing.mix_documents(docs.repartition(5)).toPandas()
    assert dict(zip(mixed.doc_id, mixed.copies)) == dict(zip(again.doc_id, again.copies))


def test_targets_are_shared_by_weight_below_twice_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 450 are shared: a and the null source stop at twice their size; b and c take 250 at 2 to 1, b up to 200.
    assert found == pytest.approx({"a": 20, None: 180, "b": 250 * 2 / 3, "c": 250 / 3})


def test_mixing_of_nothing(spark, docs):
    assert mixing.mix_documents(docs.limit(0)).count() == 0
    blank = mixing.mix_documents(docs.withColumn("text", F.lit(None).cast("string"))).toPandas()
    assert (blank.taken == 0).all() and len(blank) == docs.count()


def test_near_duplicates_equal_brute_force(docs, texts):
    prints = np.array([simhash.simhash(t) for t in texts], np.uint64)
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in zip(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3), strict=True):
            root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(len(texts))] == root
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints.tolist()
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [0, 2, 3, 5])
def test_bit_sliced_comparison_finds_all_close_pairs(radius):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (300, 3), dtype=np.uint64), axis=1)
    values, groups = centres[rng.integers(0, 6, 300)] ^ flips, np.repeat([0, 1, 2], [200, 70, 30])
    i, j = simhash.close_pairs(values, groups, radius)
    near = (np.bitwise_count(values[:, None] ^ values) <= radius) & (groups[:, None] == groups)
    assert set(zip(i.tolist(), j.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(np.triu(near, 1)))))


def test_crowded_keys_are_cut_into_tiles_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    values = spark.createDataFrame([(1 << 40 | i,) for i in range(64)], "value long")
    found = connected_components(simhash.close_links(values, 1))
    assert {(r.node, r.component) for r in found.collect()} == {(1 << 40 | i, 1 << 40) for i in range(64)}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_language_of_held_out_texts(spark, docs):
    filters = language_id.learn_filters(docs.where("doc_id < 50"))
    predict = language_id.predict_language(docs, filters)
    found = {r.doc_id: r for r in docs.select("doc_id", "lang", predict("text").alias("p")).collect()}
    assert all(found[i].p.lang_pred == found[i].lang for i in range(50, 80))
    assert [found[i].p.lang_pred for i in (80, 81, 82, 85)] == ["und"] * 4
    assert found[86].p.lang_pred in ("de", "en") and found[86].p.score < 0.5
    nothing = language_id.learn_filters(docs.limit(0))
    assert docs.select(language_id.predict_language(docs, nothing)("text")["lang_pred"]).distinct().count() == 1


def test_quality_of_held_out_texts(spark):
    rng = random.Random(9)
    rows = [(i, made_up_text(rng) if i % 4 else made_up_text(rng).replace(" ", "%%% ")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality")).where("doc_id < 400")
    network = quality.learn_quality(docs, labels.where("doc_id < 300"))
    found = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(docs, network)("text").alias("s")).collect()}
    assert np.mean([(found[i] >= 0.3) == (i % 4 != 0) for i in range(300, 400)]) > 0.95
    assert found[400] == found[401] and 0 <= found[400] <= 1
    assert quality.learn_quality(docs, labels.limit(0)).offset == 0


def test_quality_is_learned_from_whole_texts(spark):
    rng = random.Random(6)
    # Made-up texts of 6000 characters; every other one is damaged in one short place.
    texts = [made_up_text(rng, words=1800)[:6000] for _ in range(300)]
    rows = [(i, t if i % 2 else t[:1000] + "%#%#" * 10 + t[1040:], i % 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality.learn_quality(docs.drop("quality"), docs.drop("text").where("doc_id < 200"))
    scores = network.score([text.encode() for _, text, _ in rows[200:]])
    assert np.mean((scores >= 0.5) == [good for _, _, good in rows[200:]]) > 0.95


def test_quality_of_a_long_text_does_not_depend_on_how_it_is_cut(monkeypatch):
    network = quality.ByteNetwork()
    text = made_up_text(random.Random(2), words=3000).encode()
    whole = network.score([text, b"a"])
    monkeypatch.setattr(quality, "BLOCK", 4 * quality.CHUNK)
    assert network.score([text, b"a"]) == pytest.approx(whole, abs=0.02)


def plain_suffix_tree(learned):
    """Word counts and a function that predicts a word after a context, from plain dictionaries."""
    counts = Counter(w for words in learned for w in words)
    total, distinct = sum(counts.values()), len(counts)
    follows = defaultdict(Counter)
    for words in learned:
        for length in range(1, suffix_tree.DEPTH + 1):
            for i in range(length, len(words)):
                follows[tuple(words[i - length : i])][words[i]] += 1
    weights = {}

    def chance(word, context):
        if not context:
            return (counts[word] + 1) / (total + distinct + 1)
        shorter, after = chance(word, context[1:]), follows.get(context, {})
        weight = weights.get(context)
        return (after.get(word, 0) + weight * shorter) / (sum(after.values()) + weight) if weight else shorter

    for context, after in sorted(follows.items(), key=lambda x: len(x[0])):
        n, gains = sum(after.values()), {}
        if n > 1:
            for weight in suffix_tree.WEIGHTS:
                shorter = {w: chance(w, context[1:]) for w in after}
                gains[weight] = sum(
                    c * math.log((c - 1 + weight * shorter[w]) / (n - 1 + weight) / shorter[w]) for w, c in after.items()
                )
            best = max(gains, key=gains.get)
            if gains[best] > suffix_tree.GAIN:
                weights[context] = best
    return counts, chance, weights


@pytest.mark.parametrize("block_bytes", [400, 8 << 20])
def test_suffix_tree_scores_equal_a_plain_tree(spark, texts, block_bytes):
    rng = random.Random(8)
    phrases = ["in the end of the day", "the end is near", "at the end of the road we", "a day in the park"]
    texts = [t for t in texts if len(t or "") < 5000] + [" ".join(rng.choices(phrases, k=9)) for _ in range(40)]
    tokens = [(t or "").encode().lower().split() + [b"\n"] for t in texts]
    counts, chance, weights = plain_suffix_tree([words for i, words in enumerate(tokens) if i % 4])
    assert {len(context) for context in weights} == {1, 2}
    for context in list(weights)[::20]:
        # One unknown word takes the rest of the probability.
        assert sum(chance(w, context) for w in [*counts, b"?"]) == pytest.approx(1)
    docs = spark.createDataFrame([(i, t, i % 4 != 0) for i, t in enumerate(texts)], "doc_id long, text string, learns boolean")
    scored = suffix_tree.score_texts(docs.repartition(2), block_bytes=block_bytes).toPandas().set_index("doc_id")
    assert len(scored) == len(texts) and (scored.train_tokens == sum(counts.values())).all()
    for i, words in enumerate(tokens):
        assert (scored.n_tokens[i], scored.n_known[i]) == (len(words), sum(counts[w] > 0 for w in words))
        assert scored.base_score[i] == pytest.approx(sum(math.log10(chance(w, ())) for w in words))
        expected = sum(math.log10(chance(w, tuple(words[max(0, at - suffix_tree.DEPTH) : at]))) for at, w in enumerate(words))
        assert scored.score[i] == pytest.approx(expected)


def test_suffix_tree_that_learned_nothing(docs):
    nothing = suffix_tree.score_texts(docs.withColumn("learns", F.lit(False)))
    assert nothing.agg(F.sum("n_known")).first()[0] == 0
    assert nothing.count() == docs.count()
    assert suffix_tree.score_texts(docs.limit(0).withColumn("learns", F.lit(True))).count() == 0


def test_weighted_sampling_estimates_generalised_jaccard(docs, texts):
    found = weighted_sampling.fingerprint_with_edits(docs).toPandas().set_index("doc_id")
    errors = []
    for i in reversed(range(len(texts))):
        own, after = texts[i] or "", texts[i - 1] or ""
        edited = own[: len(own) - len(own) // 2] + after[: len(own) // 2]
        assert found.n_chars[i] == len(own)
        for other, near in ((edited, found.near_edited[i]), (after, found.near_next[i])):
            a, b = Counter(own.split() or [""]), Counter(other.split() or [""])
            errors.append(near - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.12
    assert found.fingerprint[0] == found.fingerprint[87] and found.fingerprint[80] == found.fingerprint[82]
    assert weighted_sampling.fingerprint_with_edits(docs.limit(0)).count() == 0


def test_filters_find_what_exact_ngram_sets_find(texts, monkeypatch):
    def plain(text):
        spaced = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
        grams = [spaced[i : i + n] for n in language_id.LENGTHS for i in range(len(spaced) - n + 1)]
        return [gram for gram in grams if gram[:2] != "  " and gram.strip()]

    learned = {"de": [t for i, t in enumerate(texts[:50]) if i % 3], "en": texts[:50:3]}
    exact = {lang: {gram for text in own for gram in plain(text)} for lang, own in learned.items()}
    filters = language_id.LanguageFilters(
        {lang: np.unique(np.concatenate([language_id._distinct_ngrams(t) for t in own])) for lang, own in learned.items()}
    )
    asked = [text or "" for text in texts]
    shares = []
    for text in asked:
        grams = plain(text)
        shares.append(max(sum(gram in own for gram in grams) for own in exact.values()) / max(len(grams), 1))
    names, scores = filters.predict(asked)
    assert scores == pytest.approx(shares, abs=0.02)
    # Long texts are scored in pieces, without a seam.
    for block in (7, 64):
        monkeypatch.setattr(language_id, "BLOCK", block)
        again, in_pieces = filters.predict(asked[:90])
        assert again == names and in_pieces == pytest.approx(scores)


def test_wide_ties_go_to_the_smallest_ids(spark):
    rng = np.random.default_rng(9)
    vectors = np.unique(rng.integers(0, 2, (900, 12)), axis=0)
    vectors = rng.permutation(vectors[vectors.any(axis=1)]).astype(float)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame.withColumn("asks", F.col("vec_id") % 20 == 0), "asks").orderBy("query_id", "rank").toPandas()
    for query, rows in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert rows.vec_id.tolist() == np.lexsort((np.arange(len(vectors)), -scores))[:20].tolist()


def test_nearest_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 300)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1000, 16)) * rng.uniform(0.5, 2, (1000, 1))
    vectors[300:600] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0]), (2080, [None] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame.withColumn("asks", F.col("vec_id") % 20 == 0), "asks").toPandas()
    assert set(found.query_id) == set(range(0, 1000, 20))
    right = 0
    for query, rows in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 21)) and rows.score.tolist() == pytest.approx(scores[rows.vec_id])
        assert rows.equals(rows.sort_values(["score", "vec_id"], ascending=[False, True]))
        right += len(set(np.lexsort((np.arange(1000), -scores))[:20]) & set(rows.vec_id))
    assert right / (50 * 20) >= 0.9
    assert neighbours.nearest(frame.limit(0).withColumn("asks", F.lit(True)), "asks").count() == 0


def test_url_rules_and_spreading_trust(spark):
    rules = [link_trust.Rule("allow", "good.com"), link_trust.Rule("block", "bad.com"), link_trust.Rule("block", "good.com", "/ads/")]
    pages = [
        (1, "http://Good.com/x?y", '<a href="https://friend.org/a">', "ok"),
        (2, "http://www.good.com/ads/1#a", None, "ok"),
        (3, "http://bad.com/", "", "ok"),
        (4, "http://farm.net/a", "<a href='http://bad.com/1'>", "ok"),
        (5, "http://friend.org", "<p>", "ok"),
        (6, "http://lone.org/a", "<p>", "ok"),
        (7, None, "<p>", "ok"),
        (8, "no scheme", "<p>", "ok"),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, verdict string")
    found = {r.page_id: r for r in link_trust.judge_urls(frame, rules).collect()}
    assert [found[i].verdict for i in range(1, 9)] == ["allow", "block", "block", "block", "allow", "allow", "allow", "allow"]
    assert [found[i].rule for i in range(1, 5)] == ["good.com/", "good.com/ads/", "bad.com/", None]
    assert (found[1].host, found[1].path, found[5].path, found[8].host) == ("good.com", "/x", "", "")
    assert found[5].trust > 0 and found[4].distrust > 0
    assert link_trust.judge_urls(frame.limit(0), rules).count() == 0


def test_pagerank_equals_power_iteration(spark):
    edges = [("a", "b", 1), ("b", "c", 3), ("b", "a", 1), ("c", "a", 2)]
    found = link_trust.spread(
        spark.createDataFrame(edges, "source string, target string, links long"),
        spark.createDataFrame([("a", 2.0)], "host string, weight double"),
        least=1e-4,
    )
    step = np.array([[0, 0.25, 1], [1, 0, 0], [0, 0.75, 0]])
    exact = np.linalg.solve(np.eye(3) - 0.85 * step, 0.15 * np.array([1, 0, 0]))
    assert {r.host: r["rank"] for r in found.collect()} == pytest.approx(dict(zip("abc", exact)), abs=1e-3)


def test_rank_reaches_hosts_many_links_away(spark):
    edges = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(53)], "source string, target string, links long")
    found = link_trust.spread(edges.coalesce(1), spark.createDataFrame([("h0", 1.0)], "host string, weight double"))
    assert {r.host: r["rank"] for r in found.collect()} == pytest.approx({f"h{i}": 0.15 * 0.85**i for i in range(54)})


def test_quotes_link_replies(spark):
    mail = [
        (1, "Shall we meet?\nAt noon.", "x"),
        (2, "Yes.\n> Shall we meet?\n> At noon.", "x"),
        (4, "Fine, see you.\n>> Lost words.\n> > Yes.\n", "x"),
        (5, "Nothing quoted.", "x"),
        (6, "Who?\n> Never sent.", "x"),
        (7, None, "x"),
        (8, "Late.\n> NOTHING   quoted.", "x"),
        (8, "Late.\n> NOTHING   quoted.", "x"),
    ]
    frame = spark.createDataFrame(mail, "message_id long, text string, depth string")
    found = sorted(tuple(r) for r in quotations.link_quotations(frame).collect() if r.message_id != 7)
    assert found == sorted(
        [
            (1, None, 1, 0, "Shall we meet?\nAt noon."),
            (2, 1, 1, 1, "Yes."),
            (4, 2, 1, 2, "Fine, see you."),
            (5, None, 5, 0, "Nothing quoted."),
            (6, None, 6, 0, "Who?"),
            (8, 5, 5, 1, "Late."),
            (8, 5, 5, 1, "Late."),
        ],
        key=lambda r: (r[0], r[1] or 0),
    )
    assert quotations.link_quotations(frame.limit(0)).count() == 0


def test_shared_lines_do_not_outweigh_the_message_that_was_quoted(spark):
    # Made-up mail: conversations interleave and share a greeting and a long disclaimer.
    hello, legal = "Good morning,", "This message is meant for nobody but the person that it names."
    mail = [
        (1, f"{hello}\nPlease call.\n{legal}"),
        (2, f"{hello}\nThe roof leaks.\n{legal}"),
        (3, f"{legal}"),
        (4, f"I will.\n> {hello}\n> Please call.\n> {legal}"),
        (5, f"Again?\n> The roof leaks.\n> {legal}"),
        (6, f"Noted.\n> {legal}"),
        (7, f"{hello}\nNo.\n> I will.\n>> {hello}\n>> Please call.\n>> {legal}"),
        (8, f"When?\n> {hello}\n> Please call.\n> Cut off by the mail program"),
    ]
    found = quotations.link_quotations(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: None, 3: None, 4: 1, 5: 2, 6: 3, 7: 4, 8: 1}


def test_common_openings_stay_in_their_conversations(spark):
    # Made-up mail: every conversation begins with the same words.
    mail = []
    for start in range(0, 4000, 10):
        mail += [(start + 1, "Hello."), (start + 2, f"Answer {start}.\n> Hello."), (start + 3, f"So?\n> Answer {start}.\n>> Hello.")]
    frame = spark.createDataFrame(mail, "message_id long, text string").repartition(7)
    found = {r.message_id: (r.parent_id, r.conversation_id, r.depth) for r in quotations.link_quotations(frame).collect()}
    for start in range(0, 4000, 10):
        first = start + 1
        assert [found[first + i] for i in range(3)] == [(None, first, 0), (first, first, 1), (first + 1, first, 2)]


def test_long_conversations_are_followed_to_their_beginning(spark):
    # Made-up mail: one conversation of 37 messages, each answering the one before.
    mail = [(1, "Line 1")] + [(i, f"Line {i}\n> Line {i - 1}") for i in range(2, 38)]
    found = quotations.link_quotations(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert sorted((r.message_id, r.conversation_id, r.depth) for r in found) == [(i, 1, i - 1) for i in range(1, 38)]


def test_samples_are_bounded_and_repeatable(spark):
    rows = [(i, "a" if i % 3 else "b") for i in range(30_000)] + [(i, None) for i in range(9)] + [(1, "c")]
    frame = spark.createDataFrame(rows, "doc_id long, lang string")
    found = sampling.sample_ids(frame, "lang", 50).collect()
    assert sorted(found) == sorted(sampling.sample_ids(frame.repartition(5), "lang", 50).collect())
    assert Counter((r.label, r.n) for r in found) == {("a", 20_000): 50, ("b", 10_000): 50, ("c", 1): 1}


def test_pipeline_keeps_clean_documents(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, sf001)
    assert kept.columns == docs.columns
    assert kept.count() == docs.where("text is not null").count()
    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.count() > 0 and tokens.where("n_tokens = 0").count() == 0


def test_pipeline_tells_rows_with_repeated_or_missing_ids_apart(spark):
    import corpus_pipeline

    rng = random.Random(8)
    texts = [made_up_text(rng, words=60) for _ in range(40)]
    # Made-up rows: every text three times, under a repeated id, without an id, or both.
    ids = [(5, 5, 5), (None, None, None), (None, 7, 7)]
    rows = [(doc_id, text, "en", f"s{i % 3}") for i, text in enumerate(texts) for doc_id in ids[i % 3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
    assert kept.where("source = 's2' and doc_id is null").count() == 0

    mixed = Counter((r.source, r.text) for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert max(mixed.values()) <= 2 * 3
    sizes = docs.select("source", mixing.count_words(F.col("text")).alias("size"))
    for row in mixing.source_targets(sizes).collect():
        assert abs(60 * sum(n for (source, _), n in mixed.items() if source == row.source) - row.target) <= 60


def test_round_trip_digests_equal_the_codec(spark):
    from hashlib import sha256

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["", None, "Grüße, it's 12 o'clock\r\n\t 本", "word " * 500]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n long, text string")
    rows = docs.select("n", byte_bpe.round_trip(spark, path)("text").alias("got")).select("n", "got.*").collect()
    with open(path, "rb") as file:
        bpe = byte_bpe.ByteBpe(file.read())
    for row in rows:
        text = texts[row.n] or ""
        ids = bpe.encode(text)
        assert tuple(row)[1:] == (len(ids) // 4, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())


def test_stages_keep_columns_with_clashing_names_and_empty_tables(spark):
    import corpus_pipeline

    names = "doc_id long, text string, lang string, source string, copies long, times long, key string, doc string"
    rows = [(i, f"text {i} " + "word " * i, "en", "a", 7, 8, "k", "d") for i in range(1, 30)]
    docs = spark.createDataFrame(rows, names)
    for stage in (corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.mix_sources):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and set(map(tuple, kept.collect())) <= set(rows)
        assert stage(spark, docs.limit(0), "").collect() == []
