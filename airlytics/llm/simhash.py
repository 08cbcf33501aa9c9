"""Near-duplicate documents by SimHash and bit-sliced comparison.

Fingerprints within a few bits of each other are found in two steps. The 64
bits are cut into blocks; two fingerprints that differ in fewer bits than there
are spare blocks agree in some set of whole blocks, so each such set of blocks
is a key under which candidates meet. Under a key, fingerprints are compared
bit-sliced: bit plane i holds bit i of all of them, 64 to a machine word. One
exclusive-or of a plane with itself, shifted by d places, compares that bit for
all pairs d places apart at once; carry-save counters add up the differences,
and words in which every pair is beyond the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlytics.llm.components import connected_components
from airlytics.llm.tables import written

SEED = 42
# Fingerprints of one key that are compared in one piece; a key with more is cut into tiles.
TILE = 4096
_HASHES = 1 << 20


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of ``text`` (A-Z lower-cased, repeats included)."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    k = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), (ends[k - 1 :] - 1).tolist(), strict=True)
    digest, total, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(words) - k + 1
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), np.uint64, n)
    for at in range(0, n, _HASHES):
        bits = np.unpackbits(hashes[at : at + _HASHES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n, bitorder="little").view(np.uint64)[0])


def fingerprint(shingle_words: int = 3) -> Callable[[Column], Column]:
    """Column function from text to its SimHash as a signed 64-bit integer."""

    def of(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(text, shingle_words) for text in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return F.pandas_udf(of, "bigint").asNondeterministic()


def _shifted(plane: np.ndarray, d: int, words: int) -> np.ndarray:
    """The first ``words`` words of ``plane`` moved down by ``d`` bits."""
    skip, bits = divmod(d, 64)
    low = plane[skip : skip + words]
    if not bits:
        return low
    return (low >> np.uint64(bits)) | (plane[skip + 1 : skip + 1 + words] << np.uint64(64 - bits))


def close_pairs(values: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of values of the same group that differ in at most ``radius`` bits.

    ``values`` (unsigned 64-bit) must be sorted by group, larger groups first:
    pairs d places apart then lie in a prefix that shrinks as d grows.
    """
    n = len(values)
    _, first, sizes = np.unique(groups, return_index=True, return_counts=True)
    by_place = np.argsort(first)
    first, sizes = first[by_place], sizes[by_place]
    # Pad so that shifted reads stay inside the planes.
    padded = np.zeros((n // 64 + 2) * 64 + 64 * (int(sizes.max(initial=0)) // 64 + 2), np.uint64)
    padded[:n] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)
    left, right = [], []
    ends = np.repeat(first + sizes, sizes)
    for d in range(1, int(sizes.max(initial=0))):
        upto = int(sizes[sizes > d].sum())
        words = (upto + 63) // 64
        counter = [np.zeros(words, np.uint64) for _ in range(radius.bit_length())]
        over = np.zeros(words, np.uint64)
        live = np.arange(words)
        for at, plane in enumerate(planes):
            differs = plane[:words] ^ _shifted(plane, d, words)
            if len(live) < words:
                differs = differs[live]
            # Carry-save addition of one bit to each of the 64 counters in a word.
            for k, digit in enumerate(counter):
                counter[k], differs = digit ^ differs, digit & differs
            over |= differs
            if radius & (radius + 1):
                over |= _above(counter, radius)
            if at % 8 == 7 and at < 63:
                keep = over != np.uint64(0xFFFFFFFFFFFFFFFF)
                if not keep.all():
                    live, over, counter = live[keep], over[keep], [digit[keep] for digit in counter]
                    if not len(live):
                        break
        if not len(live):
            continue
        near = np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64)
        word, bit = np.nonzero(near)
        i = live[word] * 64 + bit
        i = i[i < upto]
        i = i[i + d < ends[i]]
        left.append(i)
        right.append(i + d)
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def _above(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits set where the counters, read as binary numbers, are above ``radius``."""
    above = np.zeros_like(counter[0])
    equal = ~above
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal = equal & counter[k]
        else:
            above, equal = above | (equal & counter[k]), equal & ~counter[k]
    return above


def _spanning_links(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between close fingerprints, enough to connect what is connected within a key's tile."""

    def links(values: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
        _, inverse, sizes = np.unique(groups, return_inverse=True, return_counts=True)
        order = np.lexsort((inverse, -sizes[inverse]))
        order = order[sizes[inverse[order]] > 1]
        values, inverse = values[order], inverse[order]
        i, j = close_pairs(values.view(np.uint64), inverse, radius)
        root = np.arange(len(values))
        while len(i):
            # Hook every root to the smallest root that it is linked to, then flatten.
            a, b = root[i], root[j]
            differ = a != b
            if not differ.any():
                break
            i, j, a, b = i[differ], j[differ], a[differ], b[differ]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(flat := root[root], root):
                root = flat
        linked = np.flatnonzero(root != np.arange(len(values)))
        return pa.record_batch({"a": values[linked], "b": values[root[linked]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; the last key of a batch waits for the next batch."""
        held: list[tuple[np.ndarray, np.ndarray]] = []
        rows = 0
        for batch in batches:
            value, key = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("value", "key"))
            if not len(key):
                continue
            held.append((value, key))
            rows += len(key)
            if rows < 1 << 18:
                continue
            values, keys = (np.concatenate(x) for x in zip(*held, strict=True))
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield links(values[:cut], keys[:cut])
            held, rows = [(values[cut:], keys[cut:])], len(keys) - cut
        if held:
            values, keys = (np.concatenate(x) for x in zip(*held, strict=True))
            yield links(values, keys)

    return run


def close_links(values: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct 64-bit ``value`` within ``radius`` bits of each other.

    The 64 bits are cut into ``radius + 2`` blocks, so close values agree in
    two of them at least, and every pair of blocks is a key. Keys held by more
    than ``TILE`` values are cut into tiles, and each two tiles meet in a group
    of their own.
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [
        F.shiftrightunsigned("value", a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:], strict=False)
    ]
    keys = F.array(*[F.xxhash64(F.lit(n), parts[i], parts[j]) for n, (i, j) in enumerate(combinations(range(blocks), 2))])
    keyed = values.select("value", F.explode(keys).alias("key"))
    crowded = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > TILE)
    crowded = written(crowded.select("key", F.ceil(F.col("n") / TILE).alias("tiles")))
    tile = F.pmod(F.xxhash64("value"), "tiles")
    meets = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1),
        lambda other: F.xxhash64("key", F.least(tile, other), F.greatest(tile, other)),
    )
    keyed = keyed.join(crowded, "key", "left").select(
        "value", F.explode(F.when(F.col("tiles").isNull(), F.array("key")).otherwise(meets)).alias("key")
    )
    return (
        keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_spanning_links(radius), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and component of every document: doc_id, fingerprint (bigint), component_id.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; the component id is the smallest doc_id that links reach. ``docs``
    needs doc_id and text; other columns are ignored. Null, empty and blank
    texts have fingerprint 0 and are linked like others; repeated rows are kept;
    an empty table gives an empty result.
    """
    prints = written(docs.select("doc_id", fingerprint(shingle_words)(F.col("text")).alias("fingerprint")))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    firsts = written(firsts)
    links = close_links(firsts.select(F.col("fingerprint").alias("value")), radius)
    components = written(connected_components(links))
    # One row per fingerprint that more than one document or another fingerprint shares.
    members = components.join(firsts, components.node == firsts.fingerprint)
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = members.join(smallest, "component").select("fingerprint", "component_id")
    copies = firsts.where("n > 1").join(components, firsts.fingerprint == components.node, "left_anti")
    shared = written(linked.unionByName(copies.select("fingerprint", F.col("first").alias("component_id"))))
    return prints.join(shared, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )
