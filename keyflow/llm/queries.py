"""The text operators applied to whole tables.

Each function takes a session and a folder of tables and returns one row per
document, page or piece, with positions, counts and checksums in place of the
texts themselves so that results of different runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import (
    decontamination,
    divergence,
    hidden_secrets,
    languages,
    main_text,
    outliers,
    packing,
    personal_data,
    ppm,
    simhash,
    toxicity,
)
from keyflow.llm.text import id_remainder, joined_spans, whole_text
from keyflow.session import read_table

TOXIC_FROM = 0.3


def tokenizer_file() -> str:
    """The vocabulary used for packing, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _count(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _digest(spans):
    return F.sha2(joined_spans(spans), 256).alias("base_sha256")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    found = read_table(spark, folder, "documents").select(
        "doc_id", personal_data.personal_data(F.col("text")).alias("spans"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select("doc_id", *[_count(base, k) for k in personal_data.BASE_KINDS],
                        _digest(base), joined_spans(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, in plain sight or encoded."""
    found = read_table(spark, folder, "documents").select(
        "doc_id", hidden_secrets.secrets(F.col("text")).alias("spans"))
    base = F.filter("spans", lambda s: s["depth"] == 0)
    return found.select("doc_id", *[_count(base, k) for k in ("assign", "access", "hex")],
                        _digest(base), joined_spans(F.col("spans")).alias("spans"))


def toxic_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents (id, text, label), without those held out to measure the classifier."""
    labels = read_table(spark, folder, "labels").filter(id_remainder("doc_id", 4) != 2)
    return read_table(spark, folder, "documents").join(labels, "doc_id").select(
        F.col("doc_id").alias("id"), "text", F.col("toxic").alias("label"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a classifier trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    weights = toxicity.fit(toxic_training_rows(spark, folder))
    scored = docs.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"),
                         toxicity.toxicity(docs, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The languages of each document, by models learned from labelled documents."""
    docs = read_table(spark, folder, "documents")
    model = languages.fit(docs.filter(id_remainder("doc_id", 3) != 1).select(
        F.col("doc_id").alias("id"), "text", "lang"))
    found = docs.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"),
                        languages.languages(docs, model).alias("languages"))
    first = F.col("languages")[0]
    return found.select("doc_id", "held_out", first["lang"].alias("lang_pred"),
                        first["share"].alias("score"), "languages")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in windows of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many words of them."""
    found = decontamination.find_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are too short, repetitive or unlike others of their kind."""
    return outliers.judge(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under models learned from nine tenths of the documents."""
    docs = read_table(spark, folder, "documents")
    scored = ppm.score(docs, docs.filter(id_remainder("doc_id", 10) != 0))
    return scored.select("doc_id", (id_remainder("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """What sets each source's vocabulary apart from other sources and from its language."""
    return divergence.audit(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", main_text.extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
