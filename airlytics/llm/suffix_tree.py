"""Language-model scores from a probabilistic suffix tree over words.

A state of the tree is a context of up to ``DEPTH`` words. A context is kept if
what follows it diverges from what its longest kept suffix predicts: each word
that followed it is predicted from the others that did (leave one out), and the
context must predict them better than its suffix. Its distribution is smoothed
with that of its suffix, by the weight that predicted best. A text is scored from
the longest kept context at every word.

Every context of the corpus is tested, so the tree grows with the corpus and is
never in one place. Texts are cut into blocks. A block sends each distinct word
sequence once, with its count, to the range of hashes that the sequence belongs
to; the range adds up the counts of all blocks and answers. Later passes decide
on the contexts in the same way. Sequences are told apart by 56-bit hashes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlytics.llm.tables import written, written_in_buckets

# Stands for the end of a text; no word can hold a line break.
END = b"\n"
BLOCK_BYTES = 8 << 20
# Words in the longest contexts.
DEPTH = 2
# A context seen once has no other occurrence to predict its next word from, so it can't pass the test.
LEAST = 2
# Smoothing: the suffix's prediction counts as much as this many observations.
WEIGHTS = np.array([2.0, 20.0, 200.0])
# Least gain of a kept context, in natural log units, and the steps in which gains are added up.
GAIN, STEP = 3.0, 1 / 256

_BLOCKS = "block bigint, doc_ids array<bigint>, learns array<boolean>, lengths array<int>, words array<bigint>, tokens binary"
_ASKED = "part int, kind string, block bigint, keys binary, sums binary"
_ANSWERS = "part int, kind string, block bigint, answers binary, tokens bigint, words bigint"


def _packed(values: np.ndarray) -> bytes:
    """Integers byte by byte: first the lowest byte of each, last the highest, which is nearly always zero."""
    return zlib.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(size, -1).T.copy().view(kind)[:, 0]


def _tokenise(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: the hashes of their distinct words once, texts as indexes."""
    task = TaskContext.get().partitionId()
    number, size = count(task << 32), 0
    ids: list[int] = []
    learns: list[bool] = []
    texts: list[np.ndarray] = []
    index: defaultdict[bytes, int] = defaultdict(count().__next__)

    def block() -> pa.RecordBatch:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, index), np.uint64, len(index)).view(np.int64)
        return pa.record_batch(
            {
                "block": pa.array([next(number)], pa.int64()),
                "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "learns": pa.array([learns], pa.list_(pa.bool_())),
                "lengths": pa.array([np.array([len(text) for text in texts], np.int32)]),
                "words": pa.array([hashes]),
                "tokens": pa.array([_packed(np.concatenate(texts))], pa.binary()),
            }
        )

    for batch in batches:
        for doc_id, learn, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            data = text.encode("utf-8", "replace").lower().split() if text else []
            data.append(END)
            texts.append(np.fromiter(map(index.__getitem__, data), np.uint32, len(data)))
            ids.append(doc_id)
            learns.append(bool(learn))
            size += len(text or "") + 1
            if size >= block_bytes:
                yield block()
                ids, learns, texts, index, size = [], [], [], defaultdict(count().__next__), 0
    if ids:
        yield block()


def _joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """56-bit hash of each sequence made of the one before and one more word; the lowest byte is zero and costs no space."""
    mixed = (before ^ (before >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) & np.uint64(2**64 - 256)


class _Block:
    """One row of the table of blocks, with the answers it has got so far."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        def values(name: str) -> np.ndarray:
            return batch.column(name)[row].values.to_numpy(zero_copy_only=False)

        self.lengths = values("lengths")
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]]).astype(np.int64)
        # Distinct words by hash, and the place of each token's word among them.
        words = values("words").view(np.uint64)
        order, place = np.argsort(words), np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        self.words, self.word = words[order], place[_unpacked(batch.column("tokens")[row].as_py(), np.uint32)]
        self.tokens = self.words[self.word]
        self.place = np.arange(len(self.tokens)) - np.repeat(self.starts, self.lengths)
        self.learned = np.repeat(values("learns").astype(bool), self.lengths)
        self.answers: dict[str, np.ndarray] = {}
        self.asked: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        if "found" in batch.schema.names and batch.column("found")[row].is_valid:
            parts = defaultdict(list)
            for answer in sorted(batch.column("found")[row].as_py(), key=lambda x: (x["kind"], x["part"])):
                parts[answer["kind"]].append(_unpacked(answer["answers"], np.int64))
            self.answers = {kind: np.concatenate(found) for kind, found in parts.items()}

    def follow(self, tokens: int, distinct: int) -> np.ndarray | None:
        """Probability of every token given the longest kept context before it.

        Goes as far as the answers reach; what is missing then stands in ``asked``.
        """
        if "count 0" in self.answers:
            self.known = (self.answers["count 0"] >> 1)[self.word]
            chance = self.base = (self.known + 1) / (tokens + distinct + 1)
        else:
            self.asked["count 0"] = self.words, np.bincount(self.word, self.learned)[:, None]
            self.known = chance = None
        # The sequence that ends at each token: its place among the distinct ones, and how often it was learned.
        contexts, context, seen = self.words, self.word, self.known
        # Whether all learned occurrences of the sequence before are in this block.
        alone = np.zeros(len(context), bool)
        for length in range(1, DEPTH + 1):
            may = self.place >= length
            if length > 1:
                may[1:] &= seen[:-1] >= LEAST
            at = np.flatnonzero(may)
            if not len(at):
                break
            longer = _joined(contexts[context[at - 1]], self.tokens[at])
            keys, first, inverse = np.unique(longer, return_index=True, return_inverse=True)
            totals = np.bincount(inverse, self.learned[at]).astype(np.int64)
            local, reports = totals[inverse], totals > 0
            # Then those of the longer sequence are, too, and no other block needs to be asked.
            asks = ~(alone[at] | alone[at - 1])[first]
            if asks.any():
                answer = self.answers.get(f"count {length}")
                if answer is None:
                    self.asked[f"count {length}"] = keys[asks], totals[asks][:, None]
                    return None
                totals[asks], reports[asks] = answer >> 1, answer & 1
            follows = np.zeros(len(context), np.int64)
            follows[at] = totals[inverse]
            if chance is not None:
                chance = self._extended(length, contexts, context, seen, follows, at[first[reports]], at, chance)
            alone[:] = False
            alone[at] = follows[at] == local
            contexts, context, seen = keys, np.zeros(len(context), np.int64), follows
            context[at] = inverse
        return chance

    def _extended(self, length: int, contexts: np.ndarray, context: np.ndarray, seen: np.ndarray, follows: np.ndarray,
                  own: np.ndarray, at: np.ndarray, chance: np.ndarray) -> np.ndarray | None:
        """Probabilities after the contexts of one length, or None while it is open which of them are kept.

        ``own`` has one position of each sequence that this block reports to its context.
        """
        at = at[seen[at - 1] >= LEAST]
        if not len(at):
            return chance
        used = np.zeros(len(contexts), bool)
        used[context[at - 1]] = True
        number = np.cumsum(used) - 1
        kept = self.answers.get(f"state {length}")
        if kept is None:
            own = own[seen[own - 1] >= LEAST]
            n, total, suffix = follows[own][:, None], seen[own - 1][:, None], chance[own][:, None]
            gains = n * np.log((n - 1 + WEIGHTS * suffix) / ((total - 1 + WEIGHTS) * suffix))
            sums = [np.bincount(number[context[own - 1]], gain, used.sum()) for gain in np.rint(gains / STEP).T]
            self.asked[f"state {length}"] = contexts[used], np.stack(sums, axis=1)
            return None
        choice = kept[number[context[at - 1]]]
        at, weight = at[choice > 0], WEIGHTS[choice[choice > 0] - 1]
        chance = chance.copy()
        chance[at] = (follows[at] + weight * chance[at]) / (seen[at - 1] + weight)
        return chance


def _ask(parts: int, tokens: int, distinct: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What every block has to ask next, dealt out by ranges of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Block(batch, row)
                block.follow(tokens, distinct)
                for kind, (keys, sums) in block.asked.items():
                    cuts = [0, *np.searchsorted(keys, edges), len(keys)]
                    for part, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        if low < high:
                            # Only the highest bytes of sorted hashes repeat; Spark's own compression finds those.
                            planes = keys[low:high].view(np.uint8).reshape(-1, 8).T.tobytes()
                            yield pa.record_batch(
                                {
                                    "part": pa.array([part], pa.int32()),
                                    "kind": [kind],
                                    "block": batch.column("block").slice(row, 1),
                                    "keys": pa.array([planes], pa.binary()),
                                    "sums": pa.array([_packed(sums[low:high].astype(np.int64).ravel())], pa.binary()),
                                }
                            )

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Add up what all blocks sent to one range, and answer each of them.

    Counts are answered by twice the total, plus one for the one block that
    reports the sequence to its context; contexts by their smoothing weight's
    number, or 0 if they are not kept.
    """
    keys = [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.uint64)[:, 0] for x in asked["keys"].to_pylist()]
    sizes = [len(x) for x in keys]
    distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.concatenate([_unpacked(x, np.int64) for x in asked["sums"].to_pylist()]).reshape(len(inverse), -1)
    totals = np.stack([np.bincount(inverse, column) for column in sums.T], axis=1).astype(np.int64)
    reports = np.zeros(len(inverse), np.int64)
    if asked["kind"][0].as_py().startswith("count"):
        learned = np.flatnonzero(sums[:, 0])
        reports[learned[np.unique(inverse[learned], return_index=True)[1]]] = 1
        answers = 2 * totals[inverse, 0] + reports
    else:
        best = np.where(totals.max(axis=1) * STEP > GAIN, totals.argmax(axis=1) + 1, 0)
        answers = best[inverse]
    ends = np.cumsum(sizes)[:-1]
    return pa.table(
        {
            "part": asked["part"],
            "kind": asked["kind"],
            "block": asked["block"],
            "answers": pa.array([_packed(x) for x in np.split(answers, ends)], pa.binary()),
            "tokens": pa.array([int(x.sum()) for x in np.split(totals[inverse, 0] * reports, ends)], pa.int64()),
            "words": pa.array([int(x.sum()) for x in np.split(reports, ends)], pa.int64()),
        }
    )


def score_texts(docs: DataFrame, learns: str = "learns", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Learn the tree from the rows of ``docs`` whose ``learns`` is true, and score every row.

    ``docs`` has doc_id, text and ``learns``; other columns are ignored. A
    text's tokens are its words (A-Z lower-cased) and one end. Returns doc_id,
    n_tokens, n_known (tokens that were learned), train_tokens, base_score (sum
    of log10 add-one word probabilities) and score (log10 probability of the
    text under the tree). A word that was not learned is one event in either
    model, as likely as one observation in the add-one counts. Null texts count
    as empty: they hold their end only. Repeated rows are scored each, an empty
    table gives an empty result, and without texts to learn from every token
    is unknown.
    """
    texts = docs.select("doc_id", learns, "text")
    blocks = written_in_buckets(texts.mapInArrow(lambda batches: _tokenise(batches, block_bytes), _BLOCKS), "block")
    parts = max(1, blocks.count())
    informed, answers, tokens, distinct = blocks, [], 0, 0
    for _ in range(DEPTH + 1):
        asked = informed.mapInArrow(_ask(parts, tokens, distinct), _ASKED)
        answers.append(written(asked.groupBy("kind", "part").applyInArrow(_answer, _ANSWERS)))
        if len(answers) == 1:
            sizes = answers[0].where("kind = 'count 0'").agg(F.sum("tokens"), F.sum("words")).first()
            tokens, distinct = (size or 0 for size in sizes)
        found = reduce(DataFrame.unionByName, answers).groupBy("block")
        found = found.agg(F.collect_list(F.struct("kind", "part", "answers")).alias("found"))
        informed = blocks.join(found.hint("merge"), "block", "left")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Block(batch, row)
                chance = block.follow(tokens, distinct)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_ids")[row].values,
                        "n_tokens": block.lengths.astype(np.int64),
                        "n_known": np.add.reduceat((block.known > 0).astype(np.int64), block.starts),
                        "train_tokens": np.full(len(block.lengths), tokens, np.int64),
                        "base_score": np.add.reduceat(np.log10(block.base), block.starts),
                        "score": np.add.reduceat(np.log10(chance), block.starts),
                    }
                )

    return informed.mapInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
