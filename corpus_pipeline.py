"""Corpus preparation: from raw documents to token ids for training.

``STAGES`` lists the steps. Each takes (spark, docs, sf_dir) and returns a
DataFrame, which is written as Parquet and reread as the next step's documents;
``sf_dir`` holds the other tables. ``run`` applies all of them.

Every stage takes any columns beside doc_id, text, lang and source, and all but the last
return them unchanged. Null and empty texts have no language, so the first stage drops
them; a table without rows stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics.llm import byte_bpe, language_id, mixing, quality, queries, simhash
from airlytics.llm.tables import read_table, written

# Share of a text's character sequences that its language must know.
KNOWN_LANGUAGE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no learned language, and set lang to the language found."""
    predict = language_id.predict_language(docs, queries.language_filters(docs))
    found = docs.select(F.struct("*").alias("doc"), predict("text").alias("found"))
    known = (F.col("found.lang_pred") != language_id.UNKNOWN) & (F.col("found.score") >= KNOWN_LANGUAGE)
    fields = {name: F.col("doc").getField(name) for name in docs.columns} | {"lang": F.col("found.lang_pred")}
    return found.where(known).select(*[field.alias(name) for name, field in fields.items()])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    network = queries.quality_network(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(docs, network)("text") >= queries.GOOD_QUALITY)


def take(docs: DataFrame, key: Column, totals: DataFrame) -> DataFrame:
    """Repeat or drop rows of ``docs``.

    Ids may be missing or repeated, so rows are told apart by a ``key`` of their whole
    content; rows with the same key are interchangeable. ``totals`` has one row per key:
    rows (how many share it) and times (how often they are taken together). Only what
    changes is joined to the texts. It grows with the corpus, so it is never broadcast,
    and the texts are shuffled once at every size.
    """
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    changes = written(totals.where("times <> rows"))
    alone = F.when(F.col("rows") > 1, 0).otherwise(F.coalesce("times", F.lit(1)))
    taken = rows.join(changes.hint("merge"), "key", "left").select("doc", alone.cast("int").alias("times"))
    equal = changes.where("rows > 1 AND times > 0")
    if not equal.isEmpty():
        first = rows.join(equal, "key").dropDuplicates(["key"])
        taken = taken.unionByName(first.select("doc", F.col("times").cast("int").alias("times")))
    return taken.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id (a missing one is the largest)."""
    order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("id")
    key = F.struct(order, F.xxhash64(*docs.columns).alias("content"))
    found = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words=3, radius=3)
    stays = (F.col("component_id") == F.col("doc_id")).cast("int")
    totals = found.groupBy(F.col("doc_id").alias("key")).agg(F.count("*").alias("rows"), F.max(stays).alias("times"))
    return take(docs, key, totals)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop rows so that the sources reach their target weights."""
    key = F.xxhash64(*docs.columns)
    mixed = mixing.mix_documents(docs.select(key.alias("doc_id"), "source", "text"))
    totals = mixed.groupBy(F.col("doc_id").alias("key")).agg(F.count("*").alias("rows"), F.sum("copies").alias("times"))
    return take(docs, key, totals)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    encode, _ = byte_bpe.codec(spark, queries.rank_file())
    coded = docs.select("doc_id", "lang", "source", encode("text").alias("ids"))
    return coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
