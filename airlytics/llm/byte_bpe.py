"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens. A minimal perfect hash over the vocabulary
resolves a pre-token that is a vocabulary entry with one probe and one
comparison. Any other pre-token is merged from its bytes: the bytes form a
linked list, a heap yields the pair of neighbours with the lowest rank, and
each merge touches only its two neighbours, so even a pre-token of a million
bytes takes n log n steps.

Ids travel as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from hashlib import sha256
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files of byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space, as \s means it in the split pattern.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Stretches that no match of the split pattern crosses.
_STRETCH = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

# Remembered pieces of text and the longest of them: below 120 MB together.
MEMO_ENTRIES = 300_000
MEMO_LENGTH = 40


class PerfectHash:
    """Minimal perfect hash from ``keys`` to 0..n-1, by hashing and displacing buckets.

    Every bucket stores one displacement that sends its keys to free slots;
    buckets of one key store their slot itself (as ``-slot - 1``).
    """

    def __init__(self, keys: list[bytes]):
        self.size = n = max(1, len(keys))
        self.displacement = [0] * (n // 3 + 1)
        self.slots: list[int] = [-1] * n
        buckets: dict[int, list[tuple[int, int]]] = {}
        for index, key in enumerate(keys):
            h = xxhash.xxh64_intdigest(key)
            buckets.setdefault(h % len(self.displacement), []).append((h, index))
        free = None
        for bucket, members in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:
                free = free or (i for i, slot in enumerate(self.slots) if slot < 0)
                slot = next(i for i in free if self.slots[i] < 0)
                self.displacement[bucket] = -slot - 1
                self.slots[slot] = members[0][1]
                continue
            d = 0
            while True:
                at = {((h >> 32) + d * (h & 0xFFFFFFFF | 1)) % n for h, _ in members}
                if len(at) == len(members) and all(self.slots[i] < 0 for i in at):
                    break
                d += 1
            self.displacement[bucket] = d
            for h, index in members:
                self.slots[((h >> 32) + d * (h & 0xFFFFFFFF | 1)) % n] = index

    def __call__(self, key: bytes) -> int:
        """Index of ``key`` if it is one of the keys; any index otherwise."""
        h = xxhash.xxh64_intdigest(key)
        d = self.displacement[h % len(self.displacement)]
        return self.slots[-d - 1 if d < 0 else ((h >> 32) + d * (h & 0xFFFFFFFF | 1)) % self.size]


class ByteBpe:
    """A byte-level BPE vocabulary given as lines of base64 token and rank."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        pairs = [line.split() for line in rank_file.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = list(self.ranks)
        self.ids = list(self.ranks.values())
        self.by_id = {i: token for token, i in self.ranks.items()}
        self.lookup = PerfectHash(self.tokens)
        self.pattern = regex.compile(pattern)
        self.memo: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        get, out = self.memo.get, []
        for stretch in _STRETCH.findall(text):
            if (ids := get(stretch)) is None:
                pre_tokens = self.pattern.findall(stretch)
                ids = b"".join([get(x) or self._pre_token_ids(x) for x in pre_tokens])
                if len(pre_tokens) > 1:
                    self._remember(stretch, ids)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.by_id.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _pre_token_ids(self, pre_token: str) -> bytes:
        piece = pre_token.encode("utf-8", "replace")
        index = self.lookup(piece)
        found = [self.ids[index]] if self.tokens[index] == piece else self._merge(piece)
        ids = pack(f"<{len(found)}I", *found)
        self._remember(pre_token, ids)
        return ids

    def _remember(self, text: str, ids: bytes) -> None:
        if len(text) <= MEMO_LENGTH:
            if len(self.memo) >= MEMO_ENTRIES:
                self.memo.clear()
            self.memo[text] = ids

    def _merge(self, piece: bytes) -> list[int]:
        """Merge neighbours of lowest rank (leftmost first) until no pair is in the vocabulary."""
        n, rank = len(piece), self.ranks.get
        # A part is named by its first byte; after[i] is where it ends, 0 once it is merged away.
        after, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = after[i]
            if not middle or middle >= n or after[middle] != end:
                continue
            after[i], after[middle], before[end] = end, 0, i
            if end < n and (r := rank(piece[i : after[end]])) is not None:
                heappush(heap, (r, i, after[end]))
            if (left := before[i]) >= 0 and (r := rank(piece[left:end])) is not None:
                heappush(heap, (r, left, end))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return ids


def _share(spark: SparkSession, rank_file: str, pattern: str) -> Broadcast[ByteBpe]:
    """The vocabulary on every executor; its size is that of the file, not of the data."""
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(ByteBpe(file.read(), pattern))


def round_trip(spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A column function that encodes texts, decodes the ids and returns only digests of both.

    Its struct has n_tokens, ids_sha256 and decoded_sha256 (lowercase hex). Each text's ids
    and bytes are gone before the next text, so a batch needs little more memory than its
    texts. Null counts as empty.
    """
    shared = _share(spark, rank_file, pattern)

    def digest(text: str | None) -> tuple[int, str, str]:
        ids = shared.value.encode(text or "")
        return len(ids) // 4, sha256(ids).hexdigest(), sha256(shared.value.decode(ids)).hexdigest()

    def digests(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(digest, texts), columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.pandas_udf(digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string").asNondeterministic()


def codec(
    spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN
) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions (encode, decode) for the vocabulary in ``rank_file``.

    ``encode`` takes text and returns
    ids (null: no ids), ``decode`` takes ids and returns the text's bytes.
    """
    shared = _share(spark, rank_file, pattern)

    def encode(texts: pd.Series) -> pd.Series:
        one = shared.value.encode
        return pd.Series([one(text) if text else b"" for text in texts], dtype=object)

    def decode(ids: pd.Series) -> pd.Series:
        one = shared.value.decode
        return pd.Series([one(x) if x else b"" for x in ids], dtype=object)

    # Marked so that Spark runs each once per row, however often its result is used.
    return tuple(F.pandas_udf(f, "binary").asNondeterministic() for f in (encode, decode))
