"""Phrases whose words belong together, from an FM-index per shard of the corpus.

Texts become shards of word numbers. Each shard gets an FM-index: its suffixes in the
order of their first words, and the word before each suffix. A phrase is an interval of
suffixes; a step to the left or right turns it into the intervals of all longer
phrases, whose sizes are their counts. Spark adds up the counts of all shards.

Only pairs of words that are frequent in the whole corpus can be part of a frequent
phrase. So pairs are counted first, as hashes in sorted blocks, and each shard breaks
its text wherever a pair is rare. Hashes only choose what is indexed; phrases are
counted as text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlytics.llm.tables import written

LONGEST = 5
SHARD_WORDS = 2_000_000
# Pairs of all shards that are added up at once.
SLICE_PAIRS = 200_000

_END = b"\xff"  # never part of UTF-8 text
_BYTES = bytes.maketrans(
    bytes(range(65, 91)) + b".,;:!?\n\x0b\x0c\r", bytes(range(97, 123)) + _END * 10
)


class FmIndex:
    """Index over word numbers in which 0 ends a piece of text; the last number is 0."""

    def __init__(self, words: np.ndarray, depth: int = LONGEST):
        self.words, rank, width = words.astype(np.int64), words.astype(np.int64), 1
        while width < depth:
            later = np.concatenate([rank[width:], np.zeros(min(width, len(rank)), np.int64)])
            rank = np.unique(rank * (rank.max() + 1) + later, return_inverse=True)[1]
            width *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.before = self.words[self.suffixes - 1]
        # Where the suffix one word longer stands: suffixes keep their order behind an equal first word.
        self.longer = np.empty(len(words), np.int64)
        self.longer[np.argsort(self.before, kind="stable")] = np.arange(len(words))

    def single_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Intervals (first row, size) of all words."""
        rows = np.arange(len(self.words))
        return self._split(rows, np.zeros_like(rows), self.words[self.suffixes])

    def to_the_left(self, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the phrases that have one more word in front."""
        rows, phrase = self._rows(first, size)
        order = np.argsort(self.longer[rows])
        return self._split(self.longer[rows][order], phrase[order], self.before[rows][order])

    def to_the_right(self, first: np.ndarray, size: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the phrases (of ``length`` words) that have one more word behind."""
        rows, phrase = self._rows(first, size)
        return self._split(rows, phrase, self.words[(self.suffixes[rows] + length) % len(self.words)])

    def phrases(self, longest: int = LONGEST) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per length from 2: the phrases as rows of word numbers, and their counts."""
        first, size = self.single_words()
        for length in range(2, longest + 1):
            # Each phrase is met once, whichever side grows.
            first, size = self.to_the_right(first, size, length - 1) if length % 2 else self.to_the_left(first, size)
            yield self.words[self.suffixes[first][:, None] + np.arange(length)], size

    @staticmethod
    def _rows(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        phrase = np.repeat(np.arange(len(first)), size)
        return np.arange(len(phrase)) + np.repeat(first - np.cumsum(size) + size, size), phrase

    @staticmethod
    def _split(rows: np.ndarray, phrase: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut rows into intervals where the phrase or its new word changes; 0 is no word."""
        inside = word > 0
        rows, phrase, word = rows[inside], phrase[inside], word[inside]
        new = np.flatnonzero((np.diff(phrase, prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0))
        return rows[new], np.diff(np.append(new, len(rows)))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as shards of one language: vocabulary (0 ends a piece) and word numbers."""
    made, held = TaskContext.get().partitionId() << 32, 0

    def start() -> tuple[defaultdict, list[np.ndarray]]:
        numbers: defaultdict = defaultdict()
        numbers.default_factory = numbers.__len__
        numbers[_END]
        return numbers, []

    shards = defaultdict(start)

    def finished() -> Iterator[pa.RecordBatch]:
        nonlocal made
        for lang, (numbers, parts) in shards.items():
            row = made, lang, b"\n".join(numbers), np.concatenate(parts).tobytes()
            made += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, (pa.int64(), pa.string(), pa.binary(), pa.binary()))],
                ["shard", "lang", "vocabulary", "numbers"],
            )
        shards.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            words = text.as_py().encode("utf-8", "replace").translate(_BYTES).replace(_END, b" \xff ").split()
            words.append(_END)
            numbers, parts = shards[lang.as_py()]
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            held += len(words)
            if held >= SHARD_WORDS:
                yield from finished()
                held = 0
    yield from finished()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[bytes], np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i].as_py() for name in batch.schema.names if name != "numbers"}
            yield row, row.pop("vocabulary").split(b"\n"), np.frombuffer(batch["numbers"][i].as_buffer(), np.uint32)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, vocabulary, numbers in _read(batches):
        counts = np.bincount(numbers, minlength=len(vocabulary))[1:]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["lang"]] * len(counts)), pa.array(vocabulary[1:], pa.binary()).cast(pa.string()),
             pa.array(counts, pa.int64())],
            ["lang", "phrase", "f"],
        )


def _pair_hashes(lang: str, vocabulary: list[bytes], numbers: np.ndarray) -> np.ndarray:
    """A hash for every two neighbouring words; 0 where a piece ends."""
    seed = xxhash.xxh64_intdigest(lang.encode())
    words = np.array([xxhash.xxh64_intdigest(word, seed) for word in vocabulary], np.uint64)
    mixed = words * np.uint64(0x9E3779B97F4A7C15)
    pairs = (mixed ^ (mixed >> np.uint64(29)))[numbers[:-1]] + words[numbers[1:]]
    return np.where((numbers[:-1] > 0) & (numbers[1:] > 0), pairs | np.uint64(1), np.uint64(0))


def _ranges(words: int) -> int:
    """Ranges of hashes for a corpus: one holds no more pairs than a full shard, as a task takes it whole."""
    return max(8, -(-words // SHARD_WORDS))


def _pair_counts(ranges: int):
    """Counted pairs of a shard, cut into equal ranges of their hashes."""
    ends = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, vocabulary, numbers in _read(batches):
            pairs, counts = np.unique(_pair_hashes(row["lang"], vocabulary, numbers), return_counts=True)
            skip = int(len(pairs) > 0 and pairs[0] == 0)
            pairs, counts = pairs[skip:], counts[skip:].astype(np.uint32)
            cuts = np.searchsorted(pairs, ends)
            parts = [(i, p, c) for i, (p, c) in enumerate(zip(np.split(pairs, cuts), np.split(counts, cuts))) if len(p)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _, _ in parts], pa.int32()), pa.array([row["shard"]] * len(parts), pa.int64()),
                 pa.array([p.tobytes() for _, p, _ in parts], pa.binary()),
                 pa.array([c.tobytes() for _, _, c in parts], pa.binary())],
                ["part", "shard", "pairs", "counts"],
            )

    return count


def _frequent_pairs(least: int):
    """Of one range of hashes from all shards: each shard's pairs that are frequent in total."""

    def choose(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["pairs"]]
        counts = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["counts"]]
        kept: list[list[bytes]] = [[] for _ in lists]
        # The lists are sorted, so they are added up slice by slice, which needs little memory at a time.
        longest = max(lists, key=len)
        slices = max(1, sum(map(len, lists)) // SLICE_PAIRS)
        ends = longest[np.arange(1, slices) * len(longest) // slices]
        cuts = [[0, *np.searchsorted(x, ends), len(x)] for x in lists]
        for i in range(slices):
            here = [x[c[i] : c[i + 1]] for x, c in zip(lists, cuts)]
            pairs, place = np.unique(np.concatenate(here), return_inverse=True)
            total = np.bincount(place, np.concatenate([x[c[i] : c[i + 1]] for x, c in zip(counts, cuts)]), len(pairs))
            frequent = np.split((total >= least)[place], np.cumsum([len(x) for x in here])[:-1])
            for found, x, k in zip(kept, here, frequent):
                found.append(x[k].tobytes())
        return pa.table({"shard": table["shard"], "frequent": pa.array([b"".join(x) for x in kept], pa.binary())})

    return choose


def _phrase_counts(parts: int):
    """Counted phrases of a shard, whose text is broken at pairs that are rare in the corpus.

    They come as lists, dealt to ``parts`` by the hash of the phrase.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, vocabulary, numbers in _read(batches):
            frequent = np.frombuffer(b"".join(row["frequent"]), np.uint64)
            linked = np.isin(_pair_hashes(row["lang"], vocabulary, numbers), frequent)
            # A word stays if a frequent pair holds it; a 0 follows each that isn't linked to its successor.
            ends = np.append(linked, False)
            stays = ends | np.append(False, linked)
            text = np.stack([numbers, np.zeros_like(numbers)], axis=1)[stays]
            text = text[np.stack([np.ones(len(text), bool), ~ends[stays]], axis=1)]
            if not len(text):
                continue
            phrases, counts = [], []
            for found, sizes in FmIndex(text).phrases():
                phrases += [b" ".join([vocabulary[i] for i in phrase]) for phrase in found.tolist()]
                counts.append(sizes)
            part = np.fromiter(map(xxhash.xxh32_intdigest, phrases), np.int64, len(phrases)) % parts
            order = np.argsort(part, kind="stable")
            ends = pa.array(np.searchsorted(part[order], np.arange(parts + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(parts), pa.int32()), pa.array([row["lang"]] * parts, pa.string()),
                 pa.ListArray.from_arrays(ends, pa.array(phrases, pa.binary()).cast(pa.string()).take(pa.array(order))),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts)[order], pa.int64()))],
                ["part", "lang", "phrases", "counts"],
            )

    return count


def _frequent_phrases(least: int):
    """Of one part of the phrases from all shards: those that are frequent in total."""

    def add_up(table: pa.Table) -> pa.Table:
        phrases = table["phrases"].combine_chunks()
        shard = pc.list_parent_indices(phrases)
        counted = pa.table({
            "lang": table["lang"].combine_chunks().take(shard), "phrase": phrases.flatten(),
            "f": table["counts"].combine_chunks().flatten(),
        })
        total = counted.group_by(["lang", "phrase"], use_threads=False).aggregate([("f", "sum")])
        total = total.select(["lang", "phrase", "f_sum"]).rename_columns(["lang", "phrase", "f"])
        return total.filter(pc.greater_equal(total["f"], least))

    return add_up


def count_phrases(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Counts of single words and of phrases of 2 to 5 words that occur at least ``least`` times.

    ``docs`` has the columns lang and text; a null language counts as ``und``, a null or
    empty text has no words. Words are separated by spaces and tabs, pieces of text by
    ``. , ; : ! ?`` and line breaks; a phrase lies within a piece. A to Z are lower-cased.
    Returns (lang, phrase, f) for all words, and for the phrases. Other columns don't matter.
    """
    texts = docs.where(F.length("text") > 0).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shards = written(texts.mapInArrow(_shards, "shard long, lang string, vocabulary binary, numbers binary"))
    counted = "lang string, phrase string, f long"
    words = shards.mapInArrow(_word_counts, counted).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))

    # Counts of all shards meet in ranges of hashes. Every shard sends one row to every range,
    # as a shuffle does with its blocks.
    total = shards.agg(F.sum(F.octet_length("numbers"))).first()[0] or 0
    ranges = _ranges(total // 4)
    pairs = shards.mapInArrow(_pair_counts(ranges), "part int, shard long, pairs binary, counts binary")
    frequent = pairs.groupBy("part").applyInArrow(_frequent_pairs(least), "shard long, frequent binary")
    lists = frequent.where(F.octet_length("frequent") > 0).groupBy("shard").agg(F.collect_list("frequent").alias("frequent"))
    packed = "part int, lang string, phrases array<string>, counts array<long>"
    found = shards.join(lists, "shard").mapInArrow(_phrase_counts(ranges), packed)
    return written(words), written(found.groupBy("part").applyInArrow(_frequent_phrases(least), counted))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs ``a`` times is as strong as its weakest cut into two parts, with
    counts l and r: floor(1000 * a * n / (l * r)), where n counts all words of the language.
    Equal cuts go to the shorter first part. A phrase that occurs only inside one longer
    phrase is left out. See :func:`count_phrases` for what words and phrases are. Without
    frequent phrases the result is empty.
    """
    words, phrases = count_phrases(docs, least)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    parts = written(words.where(F.col("f") >= least).unionByName(phrases))

    # One word more is enough: what a longer phrase hides, the phrases between hide as well.
    size = F.size("_words")
    longer = phrases.withColumn("_words", F.split("phrase", " ")).where(size > 2)
    inner = F.array(F.slice("_words", 1, size - 1), F.slice("_words", F.lit(2), size - 1))
    hidden = longer.select("lang", F.explode(inner).alias("_words"), F.col("f").alias("a"))
    hidden = hidden.select("lang", F.array_join("_words", " ").alias("phrase"), "a").distinct()
    kept = phrases.withColumnRenamed("f", "a").join(hidden, ["lang", "phrase", "a"], "left_anti")

    cuts = kept.withColumn("_words", F.split("phrase", " ")).select(
        "lang", "phrase", "a", "_words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")
    )
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("_words", F.lit(1), F.col("k")), " ").alias("_first"),
        F.array_join(F.slice("_words", F.col("k") + 1, size), " ").alias("_rest"),
    )
    first = parts.select("lang", F.col("phrase").alias("_first"), F.col("f").alias("l"))
    rest = parts.select("lang", F.col("phrase").alias("_rest"), F.col("f").alias("r"))
    cuts = cuts.join(first, ["lang", "_first"]).join(rest, ["lang", "_rest"]).join(totals, "lang")
    # Decimals hold the products, which may pass 64 bits.
    exact = "(1000BD * a) * cast(n as decimal(19)) div (cast(l as decimal(19)) * r)"
    weakest = F.min(F.struct(F.expr(exact).cast("bigint").alias("score"), "k", "l", "r")).alias("_cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(weakest)
    order = Window.partitionBy("lang").orderBy(F.desc("_cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")
