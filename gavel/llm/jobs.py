"""Jobs of ``(spark, tables_dir) -> DataFrame`` over the document and embedding tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import (
    decontaminate,
    fingerprints,
    language,
    mixing,
    nearest,
    personal,
    phrases,
    ranking,
    repeats,
    secrets,
    similar,
    tokens,
    toxicity,
)
from gavel.sources import read_table
from gavel.workspace import run_dir

TOKEN_LIMIT = 1024


def _fold(folds: int):
    """A document's fold, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs.where(_fold(5) != 0), read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(_fold(4) != 2))
    return language.predict_languages(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.count_tokens(read_table(spark, tables_dir, "documents"), path) \
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of near copies of every document."""
    return similar.join_similar(read_table(spark, tables_dir, "documents"))


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it connects to."""
    return fingerprints.group_near_copies(read_table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranking.rank_documents(read_table(spark, tables_dir, "documents"),
                                  read_table(spark, tables_dir, "benchmark"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of every language."""
    return phrases.mine_phrases(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat a smaller document, and a digest of the rest."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by inner product of whole 256ths, of every fiftieth vector."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull() & ~odd) \
        .select("vec_id", whole.alias("vector"))
    return nearest.search(nearest.build_index(vectors), vectors.where(F.col("vec_id") % 50 == 0), k=5)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontaminate.find_items(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "benchmark"))


def _listed(spans):
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(spans: str, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, scanned through a ledger of its own."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = secrets.scan_versions(docs, run_dir(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        F.col("path").alias("doc_id"),
        *[_number("spans", k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = personal.find_personal(docs, personal.fit_field())
    found = found.withColumn("base", F.filter("spans", lambda s: s["base"]))
    return found.select("doc_id", *[_number("base", k).alias(f"n_{k}") for k in personal.KINDS],
                        F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def document_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, topic): the cluster label of a document's embedding, which has the document's id."""
    return read_table(spark, tables_dir, "embeddings").groupBy(F.col("vec_id").alias("doc_id")) \
        .agg(F.min("label").alias("topic"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sample of the documents whose tokens are spread more evenly over sources, languages and topics."""
    return mixing.mix(read_table(spark, tables_dir, "documents"), document_topics(spark, tables_dir)) \
        .select("doc_id", "source", "lang", "mix_probability")
