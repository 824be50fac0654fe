"""Runnable jobs over the corpus tables: each takes (spark, folder) and returns a DataFrame.

Each job applies one operator of this package to a whole table and reports one row per
document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.llm import bpe, exact_duplicates, html_text, infill, language, mixing, near_duplicates, quality, repeats, toxicity, warc
from wicketline.llm.storage import sized


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mixture of its sources takes."""
    plan = mixing.plan(_read(spark, folder, "documents"))
    return plan.select(
        F.col("key").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("times")).alias("taken"), "source", "shards",
    )


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text that they decode to.

    ``vocabulary`` is a tokenizer JSON file; by default ``word_bpe_49k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    definition = bpe.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = bpe.encode(_read(spark, folder, "documents").select("doc_id", "text"), definition).drop("text")
    decoded = bpe.decode(encoded, definition)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract(_read(spark, folder, "pages"))
    return texts.select(F.col("key").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of linked near duplicates that every document belongs to."""
    found = near_duplicates.find(_read(spark, folder, "documents"))
    return found.select(F.col("key").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    found = exact_duplicates.find(_read(spark, folder, "documents"))
    return found.select(
        F.col("key").alias("doc_id"), F.col("keep").alias("keep_id"), F.col("copies").alias("group_size"),
        "kept", F.lower(F.hex("digest")).alias("text_sha256"),
    )


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """The WARC record of every page, read back from the archives it was written to."""
    pages = _read(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    records = warc.round_trip(pages)
    return records.select(
        F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def _fold(key: str, folds: int) -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, folder, "documents").withColumn("held_out", F.coalesce(_fold("doc_id", 4) == 2, F.lit(False)))
    model = language.train(docs.where(~F.col("held_out")))
    return language.predict(docs, model, keep=("doc_id", "held_out"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = _read(spark, folder, "documents").withColumn("held_out", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)))
    labels = _read(spark, folder, "labels").select("doc_id", "toxic").where("toxic is not null")
    labelled = docs.where(~F.col("held_out")).join(sized(labels), "doc_id").select(F.col("doc_id").alias("key"), "text", "toxic")
    scored = toxicity.score(docs, toxicity.train(docs, labelled), keep=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The measurements, failed rules and verdict of every document."""
    judged = quality.ledger(_read(spark, folder, "documents").select("doc_id", "text"))
    failed = F.col("ledger.failed")
    return judged.select(
        "doc_id", "ledger.n_words", "ledger.word_chars", "ledger.n_symbols", "ledger.n_dup_lines",
        "ledger.n_repeat_words", (~quality.passes("base", failed)).alias("base_failed"),
        quality.passes("v1", failed).alias("kept"), failed.alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte passages found elsewhere too."""
    removed = repeats.remove(_read(spark, folder, "documents"))
    return removed.select(
        F.col("key").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, and what its output restores to."""
    made = infill.transform(_read(spark, folder, "documents").select("doc_id", "text"))
    output, form = F.col("infill.output"), F.col("infill.form")
    return made.select(
        "doc_id", F.col("infill.units").alias("n"), form.alias("form"), F.col("infill.prefix_units").alias("prefix_chars"),
        F.col("infill.middle_units").alias("middle_chars"), F.sha2(output, 256).alias("output_sha256"),
        F.sha2(infill.restore(output, form), 256).alias("restored_sha256"),
    )
