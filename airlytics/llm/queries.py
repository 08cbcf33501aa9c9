"""The corpus operators with production parameters, each over its whole table.

Every function takes (spark, sf_dir) and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics.llm import (
    byte_bpe,
    collocations,
    language_id,
    licenses,
    link_trust,
    mixing,
    neighbours,
    quality,
    simhash,
    suffix_tree,
    weighted_sampling,
)
from airlytics.llm.tables import id_remainder, read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
GOOD_QUALITY = 0.3


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")


def quality_network(docs: DataFrame, labels: DataFrame) -> quality.ByteNetwork:
    """The quality network, fitted without the rows that are held out for testing it."""
    return quality.learn_quality(docs, labels.where(id_remainder(F.col("doc_id"), 5) != 0))


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs = _documents(spark, sf_dir)
    network = quality_network(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", quality.quality_score(docs, network)("text").alias("score"))
    return scored.select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and component of every document: doc_id, fingerprint, component_id."""
    found = simhash.near_duplicates(_documents(spark, sf_dir), shingle_words=3, radius=3)
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def language_filters(docs: DataFrame) -> language_id.LanguageFilters:
    """The language filters, fitted without the rows that are held out for testing them."""
    return language_id.learn_filters(docs.where(id_remainder(F.col("doc_id"), 3) != 1))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score."""
    docs = _documents(spark, sf_dir)
    predict = language_id.predict_language(docs, language_filters(docs))
    found = docs.select("doc_id", predict("text").alias("found"))
    return found.select("doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "found.*")


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents: doc_id, size, source_size, target, taken, copies."""
    mixed = mixing.mix_documents(_documents(spark, sf_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round trip of every document: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    digests = byte_bpe.round_trip(spark, rank_file())
    return _documents(spark, sf_dir).select("doc_id", digests("text").alias("coded")).select("doc_id", "coded.*")


def score_language_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document beside a plain word-count score.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    scored = suffix_tree.score_texts(_documents(spark, sf_dir).withColumn("learns", ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how near they are."""
    return weighted_sampling.fingerprint_with_edits(_documents(spark, sf_dir))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one: query_id, rank, vec_id, score."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors.withColumn("asks", F.col("vec_id") % 20 == 0), "asks", k=20)


URL_RULES = (
    link_trust.Rule("allow", "com"),
    link_trust.Rule("block", "example.com", "/en/"),
    link_trust.Rule("allow", "www.example.com", "/en/"),
    link_trust.Rule("block", "net", "/es/"),
    link_trust.Rule("block", "net", "/fr/"),
)


def filter_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page's URL: page_id, host, path, rule, verdict, trust, distrust."""
    return link_trust.judge_urls(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"), URL_RULES)


def find_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language: lang, rank, phrase, a, l, r, n, score."""
    return collocations.collocations(_documents(spark, sf_dir), least=100, top=2000)


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that every document states.

    Columns: doc_id, n_words, n_base (places of the base phrases), first_word and last_word
    (where the first and the last of them start), base_labels, labels (of phrases and
    templates), score (the largest share of a template that the text holds).
    """
    docs = _documents(spark, sf_dir)
    scan = licenses.license_matches(docs)
    found = docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
    base = F.filter("matches", lambda match: match["phrase"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(base["first"]).alias("first_word"),
        F.array_max(base["first"]).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.share"), F.lit(0.0)).alias("score"),
    )
