"""Prepare a corpus for training: drop poor texts and near copies, mix the sources, pack sequences.

Each stage takes the session, the documents that its predecessor kept and the folder
of the source tables.  All but the last return documents with the columns they had.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import mixing, ngram_join, packing, quality
from rosterflow.llm.scratch import Scratch


def keep_good_texts(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop what the quality classifier rejects.

    NULL and empty texts are judged by their missing words, repeated rows alike; an empty table stays empty.
    """
    return quality.accepted(documents, quality.train(documents, spark.read.parquet(f"{root}/labels.parquet")))


def keep_one_of_near_copies(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that repeat an id stay or go together; rows without an id stay, since nothing tells them apart.
    Documents without words are no copies of each other.
    """
    scratch = Scratch(spark)
    groups = ngram_join.near_copies(documents, scratch)
    copies = scratch.save(groups.where("doc_id != component_id").select("doc_id").distinct(), "copies")
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of the words.

    Documents without words are dropped; a NULL source is a source; of rows that repeat an id, all are repeated as often as the one taken most.
    """
    taken = mixing.mix(documents, Scratch(spark)).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = documents.select(F.struct("*").alias("row"))
    return (rows.join(taken, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def pack_sequences(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Tokenise the mix and lay it out in training sequences.

    Each row is packed, repeated ones again; a NULL or empty text is its end token alone.
    """
    return packing.pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; each stage's result is stored and read again."""
    scratch = Scratch(spark)
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        documents = scratch.save(stage(spark, documents, sf_dir), f"stage-{number}")
    return documents
