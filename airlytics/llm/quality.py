"""Text quality by a small byte-level convolutional network in numpy.

The network reads raw bytes. Learned filters slide over every position of the
text, which is cut into chunks that overlap by a filter's width so that no
position is lost. Each filter's largest answer in a chunk is kept; the mean and
the maximum of these over all chunks go through one logistic unit.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlytics.llm.sampling import sample_ids

WIDTH = 8
FILTERS = 16
CHUNK = 512
# Bytes that are scored at a time.
BLOCK = 1 << 20
# Chunks that are compared at a time in training.
SLICE = 1024


def _chunks(text: bytes) -> np.ndarray:
    """All chunks of a text, each with the bytes that its last positions read (chunks x bytes)."""
    count = -(-(len(text) + WIDTH - 1) // CHUNK)
    data = np.frombuffer(text.ljust(count * CHUNK + WIDTH - 1, b"\0"), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK + WIDTH - 1)[::CHUNK]


class ByteNetwork:
    """Filters (WIDTH x 256 x FILTERS), their bias, and the logistic unit."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.filters = (random.normal(size=(WIDTH, 256, FILTERS)) * 0.1).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.weights = (random.normal(size=2 * FILTERS) * 0.1).astype(np.float32)
        self.offset = 0.0
        self.pairs: np.ndarray | None = None

    def _answers(self, data: np.ndarray) -> np.ndarray:
        """Answer of every filter at every position of ``data``.

        Two neighbouring bytes are looked up together, which halves the reads.
        """
        if self.pairs is None:
            self.pairs = (self.filters[0::2, :, None] + self.filters[1::2, None, :]).reshape(-1, 65536, FILTERS)
        two = data[:-1].astype(np.int32) * 256 + data[1:]
        n = len(data) - WIDTH + 1
        out = self.pairs[0][two[:n]]
        for k in range(1, WIDTH // 2):
            out += self.pairs[k][two[2 * k : 2 * k + n]]
        return out

    def chunk_maxima(self, data: np.ndarray) -> np.ndarray:
        """Largest answer of each filter in each chunk of one text (its bytes, padded by WIDTH - 1 zeros)."""
        starts = np.arange(0, len(data) - WIDTH + 1, CHUNK)
        return np.maximum(np.maximum.reduceat(self._answers(data), starts) + self.bias, 0)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for each text."""
        total, most = np.zeros((len(texts), FILTERS)), np.zeros((len(texts), FILTERS))
        chunks = np.zeros(len(texts))
        part: list[bytes] = []
        of: list[int] = []
        size = 0

        def flush() -> None:
            # Every piece is padded to whole chunks, so chunks never mix two texts.
            data = np.frombuffer(b"".join(part) + bytes(WIDTH - 1), np.uint8)
            maxima = self.chunk_maxima(data)
            owner = np.repeat(of, [len(x) // CHUNK for x in part])
            np.add.at(total, owner, maxima)
            np.maximum.at(most, owner, maxima)
            np.add.at(chunks, owner, 1)

        for i, text in enumerate(texts):
            for at in range(0, max(1, len(text)), BLOCK):
                # A long text's next piece begins with the bytes that this one's last positions read;
                # zeros keep the last positions of a text from reading the next text.
                piece = text[at : at + BLOCK + WIDTH - 1]
                piece += bytes(WIDTH - 1 + -(len(piece) + WIDTH - 1) % CHUNK)
                part.append(piece)
                of.append(i)
                size += len(piece)
                if size >= BLOCK:
                    flush()
                    part, of, size = [], [], 0
        if part:
            flush()
        features = np.hstack([total / np.maximum(chunks, 1)[:, None], most])
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.offset, -30, 30)))

    def _strongest(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each filter answers most in each chunk, and that answer."""
        answers = self.filters[0][data[:, :CHUNK]]
        for k in range(1, WIDTH):
            answers += self.filters[k][data[:, k : k + CHUNK]]
        where = answers.argmax(axis=1)
        return where, np.take_along_axis(answers, where[:, None], 1)[:, 0] + self.bias

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int, rate: float = 0.01, seed: int = 7) -> None:
        """Train on whole texts by Adam on the log loss; chunks are pooled as in scoring.

        The maximum passes its gradient on to the one position that won, so a
        step touches few filter entries.
        """
        random = np.random.default_rng(seed)
        names = ("filters", "bias", "weights")
        moments = {name: [np.zeros_like(getattr(self, name)), np.zeros_like(getattr(self, name))] for name in names}
        balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
        step = 0
        for epoch in range(epochs):
            for rows in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 64)):
                chunks = [_chunks(texts[row]) for row in rows]
                count = np.array([len(x) for x in chunks])
                starts, data = np.cumsum(count) - count, np.concatenate(chunks)
                parts = [self._strongest(data[at : at + SLICE]) for at in range(0, len(data), SLICE)]
                where, top = (np.concatenate(x) for x in zip(*parts, strict=True))
                pooled = np.maximum(top, 0)
                widest = np.array([at + pooled[at : at + n].argmax(axis=0) for at, n in zip(starts, count, strict=True)])
                mean = np.add.reduceat(pooled, starts) / count[:, None]
                features = np.hstack([mean, np.maximum.reduceat(pooled, starts)]).astype(np.float32)
                guess = 1 / (1 + np.exp(-np.clip(features @ self.weights + self.offset, -30, 30)))
                error = ((guess - labels[rows]) * balance[rows] / len(rows)).astype(np.float32)
                back = np.repeat(error / count, count)[:, None] * self.weights[:FILTERS]
                back[widest, np.arange(FILTERS)] += error[:, None] * self.weights[FILTERS:]
                back = (back * (top > 0)).astype(np.float32)
                gradient = {
                    "filters": np.zeros_like(self.filters),
                    "bias": back.sum(axis=0),
                    "weights": error @ features + 1e-4 * self.weights,
                }
                for k in range(WIDTH):
                    won = np.take_along_axis(data, where + k, 1)
                    np.add.at(gradient["filters"][k], (won, np.arange(FILTERS)[None]), back)
                step += 1
                for name in names:
                    first, second = moments[name]
                    first += 0.1 * (gradient[name] - first)
                    second += 0.001 * (gradient[name] ** 2 - second)
                    moved = first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
                    setattr(self, name, (getattr(self, name) - rate * moved).astype(np.float32))
                self.offset -= 5 * rate * float(error.sum())
        self.pairs = None


def learn_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = 800, epochs: int = 12
) -> ByteNetwork:
    """Fit the network on labelled documents.

    ``docs`` has doc_id and text, ``labels`` has doc_id and ``label`` (1 is
    good, 0 is bad; others are ignored). At most ``per_label`` documents of each
    label are read, each as a whole. Without both labels the network answers 0.5 plus nothing learned.
    """
    chosen = sample_ids(labels.where(F.col(label).isin(0, 1)), label, per_label)
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data")
    sample = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "n", data)
    rows = sample.orderBy("doc_id").toPandas()
    network = ByteNetwork()
    if rows.label.nunique() < 2:
        return network
    network.fit([bytes(text) for text in rows.data], rows.label.to_numpy(), epochs)
    # Training weighs both labels alike; the offset brings their real shares back.
    counts = rows.groupby("label").n.first()
    network.offset += float(np.log(counts[1] / counts[0]))
    return network


def quality_score(docs: DataFrame, network: ByteNetwork) -> Callable[[Column], Column]:
    """Column function from text to the probability of good quality; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score([text.encode("utf-8", "replace") if text else b"" for text in texts]))

    return F.pandas_udf(score, "double").asNondeterministic()
