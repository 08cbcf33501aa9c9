"""Spelling variants: words one edit apart, grouped under the form that most texts use.

Asymmetric q-chunks: one word of a pair contributes two disjoint chunks, its halves; the
other contributes the grams that such a chunk can meet, at the same place or one to the
side. One edit leaves one of the chunks whole. The half that it hits is cut once more in
the same way, so that candidates share about three quarters of their letters, and no
common beginning or ending brings many unrelated words together. Every candidate is then
verified by its edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlytics.llm.tables import written

_PIECES = 4


def _grams(word: str, chunked: Column) -> Column:
    """Keys of ``word`` for partners of ``chunked`` letters: all but one piece, from both ends."""

    def without(piece: int) -> Column:
        left, right = F.floor(chunked * piece / _PIECES), chunked - F.floor(chunked * (piece + 1) / _PIECES)
        start = F.char_length(word) - right + 1
        return F.xxhash64(
            chunked, F.lit(piece), F.substring(F.col(word), F.lit(1), left), F.substring(F.col(word), start, right)
        )

    return F.array(*[without(piece) for piece in range(_PIECES)])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words one inserted, deleted or replaced letter apart: a, b.

    Each pair comes once, the shorter word first, equally long ones in code-point order.
    """
    length = F.char_length("word")
    chunks = words.select(F.col("word").alias("a"), length.alias("size"), F.explode(_grams("word", length)).alias("key"))
    # The partner is as long as the word that is cut, or one letter longer.
    grams = words.select(
        F.col("word").alias("b"), F.explode(F.concat(_grams("word", length), _grams("word", length - 1))).alias("key")
    )
    longer = F.char_length("b") > F.col("size")
    met = chunks.join(grams, "key").where((longer | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "b").distinct()


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Group the words of a vocabulary by spelling: word, form, root, n, n_near, form_n.

    ``words`` has the columns word (each once) and n, its occurrences. A word's ``form`` is
    the most frequent word one edit away, if at least ``ratio`` times as frequent (ties: the
    first in code-point order), else null; ``root`` is where the forms lead, the word itself
    if it has none. ``n_near`` counts the words one edit away. Null words are left out;
    other columns don't matter; an empty vocabulary gives no rows.
    """
    words = written(words.where(F.col("word").isNotNull()).select("word", "n"))
    pairs = written(near_words(words))
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"))
    )
    near = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    follows = F.col("form_n") >= ratio * F.col("n")
    found = written(found.select(
        "word", F.when(follows, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(follows, F.col("form_n")).alias("form_n"),
    ))
    roots = _last_forms(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow word -> root links to their ends; each round doubles the distance covered.

    Every link leads to a much more frequent word, so chains are short and have an end.
    """
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(links.join(further, "root", "left"))
        if joined.where("next IS NOT NULL").isEmpty():
            return links
        links = joined.select("word", F.coalesce("next", "root").alias("root"))
