"""Language identification with bit-sliced Bloom filters over character n-grams.

One Bloom filter per language would need one lookup per language. Here the
filters lie side by side: position p of the table holds one bit per language,
so a few reads and an AND return the set of all languages that contain an
n-gram. A text's hits are counted per language, and each count is corrected for
the share of n-grams that the language's filter accepts by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlytics.llm.sampling import sample_ids

LENGTHS = (2, 3, 4)
PROBES = 2
UNKNOWN = "und"
# Characters that are scored at a time.
BLOCK = 1 << 20

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
_letter_table: list[np.ndarray] = []


def _is_letter(codes: np.ndarray) -> np.ndarray:
    if not _letter_table:
        _letter_table.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letter_table[0][codes]


def ngrams(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams of all pieces (see :func:`_blocks`), the piece that each comes from, and letters per piece.

    Anything but a letter counts as a space; n-grams that begin with two spaces or
    hold no letter are left out. What begins behind the first ``BLOCK`` characters of
    a piece belongs to the next one.
    """
    codes = np.frombuffer("".join(pieces).encode("utf-32-le", "replace"), np.uint32)
    lengths = np.array([len(piece) for piece in pieces], np.int64)
    owner = np.repeat(np.arange(len(pieces)), lengths)
    own = np.ones(len(codes), bool)
    for end, length in zip(lengths.cumsum(), lengths, strict=True):
        if length > BLOCK:
            own[end - length + BLOCK : end] = False
    letter = _is_letter(codes)
    letters = np.bincount(owner[letter & own], minlength=len(pieces))
    codes = np.where(letter, codes, 32).astype(np.uint64)
    hashes, owners = [], []
    rolling = codes.copy()
    for n in range(2, max(LENGTHS) + 1):
        rolling = rolling[:-1] * _MIX[0] + codes[n - 1 :]
        if n in LENGTHS and len(rolling):
            inside = (owner[: len(rolling)] == owner[n - 1 :]) & (letter[: len(rolling)] | letter[1 : len(rolling) + 1])
            inside &= own[: len(rolling)]
            mixed = rolling[inside] * _MIX[1]
            hashes.append(mixed ^ (mixed >> np.uint64(29)))
            owners.append(owner[: len(rolling)][inside])
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), letters
    return np.concatenate(hashes), np.concatenate(owners), letters


class LanguageFilters:
    """Bloom filters of up to 64 languages a word, one bit per language."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = list(grams)
        # At least 32 positions for each n-gram of the largest language.
        bits = max(21, (32 * max((len(found) for found in grams.values()), default=0)).bit_length())
        self.shift = np.uint64(64 - bits)
        words = -(-len(grams) // 64)
        kind = np.uint8 if len(grams) <= 8 else np.uint64
        self.table = np.zeros((words, 1 << bits), kind)
        self.by_chance = np.zeros(len(grams))
        for i, found in enumerate(grams.values()):
            bit = kind(1 << i % 64)
            for at in self._places(found):
                self.table[i // 64, at] |= bit
            self.by_chance[i] = np.mean((self.table[i // 64] & bit) != 0) ** PROBES

    def _places(self, hashes: np.ndarray) -> list[np.ndarray]:
        return [(hashes * mix >> self.shift).astype(np.int64) for mix in _MIX[:PROBES]]

    def counts(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hits (pieces x languages), n-grams and letters of each piece."""
        hashes, owner, letters = ngrams(pieces)
        total = np.bincount(owner, minlength=len(pieces))
        places = self._places(hashes)
        hits = np.zeros((len(pieces), len(self.languages)))
        for word, table in enumerate(self.table):
            contains = table[places[0]]
            for at in places[1:]:
                contains &= table[at]
            for i in range(word * 64, min(word * 64 + 64, len(self.languages))):
                has = (contains >> table.dtype.type(i % 64)) & table.dtype.type(1)
                hits[:, i] = np.bincount(owner, weights=has, minlength=len(pieces))
        return hits, total, letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score (share of the n-grams that the language contains) of each text."""
        hits, total, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts)), np.zeros(len(texts))
        for part, of in _blocks(texts):
            for sums, found in zip((hits, total, letters), self.counts(part), strict=True):
                np.add.at(sums, of, found)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        hits = np.maximum((hits - total[:, None] * self.by_chance) / (1 - self.by_chance), 0)
        best = hits.argmax(axis=1)
        score = np.where(letters > 0, hits[np.arange(len(texts)), best] / np.maximum(total, 1), 0.0)
        names = [self.languages[i] if n else UNKNOWN for i, n in zip(best, letters, strict=True)]
        return names, np.clip(score, 0, 1)


def _blocks(texts: list[str]) -> Iterator[tuple[list[str], list[int]]]:
    """Lists of pieces, about ``BLOCK`` characters together, with the text that each belongs to.

    Texts are lower-cased between two spaces. Of a longer text, every piece also holds the
    characters that complete the n-grams beginning in its first ``BLOCK``.
    """
    part: list[str] = []
    of: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        text = f" {text.lower()} "
        for at in range(0, len(text), BLOCK):
            piece = text[at : at + BLOCK + max(LENGTHS) - 1]
            if size + len(piece) > BLOCK and part:
                yield part, of
                part, of, size = [], [], 0
            part.append(piece)
            of.append(i)
            size += len(piece)
    if part:
        yield part, of


def _distinct_ngrams(text: str) -> np.ndarray:
    return np.unique(np.concatenate([np.unique(ngrams(pieces)[0]) for pieces, _ in _blocks([text])]))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = batch.to_pandas()
        for label, rows in table.groupby("label"):
            found = [_distinct_ngrams(text) for text in rows.text if text]
            if found:
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch(
                    {"label": [label] * len(grams), "gram": grams.view(np.int64), "n": n.astype(np.int64)}
                )


def learn_filters(
    docs: DataFrame,
    lang: str = "lang",
    docs_per_language: int = 1000,
    least_share: float = 0.01,
) -> LanguageFilters:
    """Fit the filters on the rows of ``docs`` (doc_id, text and ``lang``).

    At most ``docs_per_language`` documents of each non-null language are read.
    A language's filter holds every n-gram that at least ``least_share`` of these
    documents contain: rarer ones are mostly names and foreign words. An empty
    table gives filters without languages, which find every text ``und``; a repeated
    doc_id counts as often as it occurs, and other columns are ignored.
    """
    chosen = sample_ids(docs, lang, docs_per_language)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    counted = sample.mapInArrow(_document_frequencies, "label string, gram bigint, n bigint")
    counted = counted.groupBy("label", "gram").agg(F.sum("n").alias("n"))
    sizes = chosen.groupBy("label").agg(F.count("*").alias("docs"))
    kept = (
        counted.join(F.broadcast(sizes), "label")
        .where(F.col("n") >= F.greatest(F.lit(1.0), least_share * F.col("docs")))
        .select("label", "gram")
        .toPandas()
    )
    # Languages in code-point order, so that equal counts always go to the same one.
    grams = {label: rows.gram.to_numpy(np.int64).view(np.uint64) for label, rows in kept.groupby("label", sort=True)}
    return LanguageFilters(grams)


def predict_language(docs: DataFrame, filters: LanguageFilters) -> Callable[[Column], Column]:
    """Column function from text to struct(lang_pred, score).

    Null texts and texts without a letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict([text or "" for text in texts])
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()
