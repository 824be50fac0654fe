"""From raw documents to token ids: the stages of a training corpus, each stored before the next.

Every stage takes (spark, docs, folder) and returns the documents it keeps, with their columns
unchanged; the last one adds the token ids. ``run`` applies all of them to the documents table
of a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.llm import bpe, exact_duplicates, mixing, near_duplicates, quality
from wicketline.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a rule of the current quality policy."""
    ledger = "ledger"
    while ledger in docs.columns:
        ledger += "_"
    judged = quality.ledger(docs, into=ledger)
    return judged.where(quality.passes("v1", F.col(f"{ledger}.failed"))).drop(ledger)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_duplicates.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of linked near duplicates."""
    return near_duplicates.drop_linked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights; a document drawn twice comes twice."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs, bpe.read_vocabulary(path))


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
