"""Document fingerprints by consistent weighted sampling.

Every word of a text is a term that weighs as often as it occurs. For each of
``SAMPLES`` positions of the fingerprint, a term draws two gamma variables and a
uniform one from its hash, so the same term draws the same numbers in every
text. They fix a level near the term's weight and a value; the term of smallest
value is the sample. Two texts agree on a sample with a probability equal to
their generalised Jaccard similarity: the sum of the smaller weights over the
sum of the larger ones.

All of it is DataFrame functions. Texts are shuffled by document once; the
terms of a text are counted and sampled where they are.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlytics.llm.tables import WHITE_SPACE, written
from airlytics.operators.ordering import with_global_position

# Samples of a fingerprint: groups of samples that one aggregation draws, and samples in a group.
GROUPS, GROUP_SAMPLES = 4, 8
SAMPLES = GROUPS * GROUP_SAMPLES
# Hexadecimal digits of a sample in the fingerprint.
DIGITS = 4
# Polynomial for -ln(1 - x / 2^17), x from 0 to 2^16: within 1e-5.
FACTOR_LOG = (
    np.polynomial.Chebyshev.interpolate(lambda x: -np.log1p(-x / (1 << 17)), 5, domain=[0, 1 << 16])
    .convert(kind=np.polynomial.Polynomial)
    .coef.tolist()
)


def words(text: Column) -> Column:
    """Words of ``text``; a text without words has the empty word."""
    return F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), WHITE_SPACE)


def _gamma(bits: Column) -> Column:
    """A gamma variable of shape 2 from 64 random bits: minus the logarithm of two uniform ones.

    A uniform variable is a power of 1/2, found by counting zero bits, times a
    factor in (1/2, 1]; only the factor's logarithm is computed, by a polynomial.
    """
    total = F.lit(-2 * math.log(2))
    for at in (0, 32):
        run = F.shiftrightunsigned(bits, at).bitwiseAND(0xFFFF).bitwiseOR(0x10000)
        rest = F.shiftrightunsigned(bits, at + 16).bitwiseAND(0xFFFF).cast("double")
        logarithm = F.lit(FACTOR_LOG[-1])
        for coefficient in reversed(FACTOR_LOG[:-1]):
            logarithm = logarithm * rest + coefficient
        total = total + F.bit_count(run.bitwiseXOR(run - 1)) * math.log(2) + logarithm
    return total


def _sample_values(term: Column, number: Column, weights: list[Column]) -> list[Column]:
    """The value that ``term`` reaches in sample ``number`` at each of its ``weights`` (as logarithms)."""
    first = F.xxhash64(term, number)
    second = F.xxhash64(first)
    r, log_c = _gamma(first) + 1e-9, F.ln(_gamma(second) + 1e-9)
    beta = F.shiftrightunsigned(F.xxhash64(second), 11) / float(1 << 53)
    return [log_c - r * (F.floor(weight / r + beta) - beta + 1) for weight in weights]


def _digits(value: Column) -> Column:
    return F.lpad(F.hex(F.xxhash64(value).bitwiseAND((1 << 4 * DIGITS) - 1)), DIGITS, "0")


def fingerprints(texts: DataFrame, keys: list[str], first: str, second: str) -> DataFrame:
    """Fingerprints of two texts per row, as ``first_print`` and ``second_print`` beside ``keys``.

    ``keys`` must tell rows apart. Null counts as empty. If ``texts`` is
    partitioned by one of the keys, nothing is shuffled before the samples are drawn.
    """
    both = texts.select(
        *keys,
        F.size(words(F.coalesce(first, F.lit("")))).alias("_n"),
        F.concat(words(F.coalesce(first, F.lit(""))), words(F.coalesce(second, F.lit("")))).alias("_words"),
    )
    each = both.select(*keys, "_n", F.posexplode("_words").alias("_at", "_word"))
    is_first = F.col("_at") < F.col("_n")
    counted = each.groupBy(*keys, F.xxhash64("_word").alias("_term")).agg(
        F.sum(is_first.cast("int")).alias("_one"), F.sum((~is_first).cast("int")).alias("_two")
    )
    # ln(0) is null, and a minimum leaves nulls out: a term that a text lacks is no candidate.
    grouped = counted.select(
        *keys,
        "_term",
        F.ln("_one").alias("_one"),
        F.ln("_two").alias("_two"),
        F.explode(F.array(*[F.lit(g) for g in range(GROUPS)])).alias("_group"),
    )
    least = []
    for k in range(GROUP_SAMPLES):
        number = F.col("_group") * GROUP_SAMPLES + k
        values = _sample_values(F.col("_term"), number, [F.col("_one"), F.col("_two")])
        least += [F.min(value).alias(f"_{name}{k}") for name, value in zip("ab", values, strict=True)]
    drawn = grouped.groupBy(*keys, "_group").agg(*least)
    parts = [F.concat(*[_digits(F.col(f"_{name}{k}")) for k in range(GROUP_SAMPLES)]).alias(name) for name in "ab"]
    drawn = drawn.select(*keys, F.struct("_group", *parts).alias("_part"))
    gathered = drawn.groupBy(*keys).agg(F.array_sort(F.collect_list("_part")).alias("_parts"))
    return gathered.select(
        *keys,
        F.array_join("_parts.a", "").alias("first_print"),
        F.array_join("_parts.b", "").alias("second_print"),
    )


def likeness(one: str, other: str) -> Column:
    """Share of the samples on which two fingerprint columns agree."""
    same = F.expr(
        f"size(filter(sequence(0, {SAMPLES - 1}), "
        f"i -> substring({one}, i * {DIGITS} + 1, {DIGITS}) = substring({other}, i * {DIGITS} + 1, {DIGITS})))"
    )
    return same / F.lit(float(SAMPLES))


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, the same text after an edit, and compare.

    The edit replaces the last half of a text's characters by the first as many
    of the next document's (all, if it has fewer), in descending order of
    doc_id; the first document follows the last. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next
    (likeness to the edited text and to the next document).

    ``docs`` needs doc_id and text; other columns are ignored. Null counts as
    empty; texts without words share one fingerprint. Rows that repeat a doc_id
    are all returned and have the same next document; as a next document the
    first of them counts. An empty table gives an empty result.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ids = texts.groupBy("doc_id").agg(F.max(F.floor(F.length("text") / 2)).alias("half"))
    placed = written(with_global_position(ids, [F.desc("doc_id")]).select("doc_id", "half", "position"))
    last = placed.agg(F.coalesce(F.max("position"), F.lit(0))).first()[0]
    after = placed.select(
        F.col("doc_id").alias("before_id"), F.col("half").alias("wanted"), (F.col("position") % last + 1).alias("position")
    ) if last else placed.select(F.col("doc_id").alias("before_id"), F.col("half").alias("wanted"), "position")
    follows = written(placed.join(after, "position").select("doc_id", "before_id", "wanted"))

    openings = (
        texts.join(follows, "doc_id")
        .groupBy(F.col("before_id"))
        .agg(F.min_by(F.expr("left(text, int(wanted))"), "row").alias("opening"), F.first("doc_id").alias("next_id"))
    )
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.left("text", size - half), F.left("opening", half))
    joined = texts.join(openings, texts.doc_id == openings.before_id).select("doc_id", "row", "next_id", "text", edited.alias("edited"))
    prints = fingerprints(joined, ["doc_id", "row"], "text", "edited")
    facts = joined.select("doc_id", "row", "next_id", size.alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    found = written(facts.join(prints, ["doc_id", "row"]))
    nexts = found.groupBy(F.col("doc_id").alias("next_id")).agg(F.min_by("first_print", "row").alias("next_print"))
    return found.join(nexts, "next_id").select(
        "doc_id",
        F.col("n_chars").cast("bigint").alias("n_chars"),
        "edited_sha256",
        F.col("first_print").alias("fingerprint"),
        F.col("second_print").alias("edited_fingerprint"),
        likeness("first_print", "second_print").alias("near_edited"),
        likeness("first_print", "next_print").alias("near_next"),
    )
