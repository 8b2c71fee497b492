"""Prepare a document collection for language-model training, one written stage after the other.

Each stage takes the documents that the stage before kept. All but the last
return them with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import leaks, nearcopies, pieces, repeats, toxicity
from uptake.llm.queries import TOXIC, table
from uptake.sources.scratch import stored

#: Bytes from which text repeated across documents is removed: less than fifty words take.
PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity.fit_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model) < TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id. Rows that repeat an id are judged one by one."""
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    copies = nearcopies.near_copy_groups(rows.select(F.struct("doc_id", "__row").alias("doc_id"), "text")).where("not kept").select("doc_id.__row")
    # Only rows that stand there several times are shuffled with their texts.
    repeated = stored(rows.groupBy("__row").count().where("count > 1").select("__row"))
    once = rows.join(repeated, "__row", "left_anti").unionByName(rows.join(repeated, "__row", "left_semi").dropDuplicates(["doc_id", "text"]))
    return once.join(copies, "__row", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once; n_chars is counted anew."""
    cut = repeats.remove_repeats(docs, length=PASSAGE_BYTES, characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.join(leaks.benchmark_leaks(docs, table(spark, sf_dir, "benchmark")).select("doc_id"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as vocabulary pieces, with the text decoded from them."""
    return pieces.encode_pieces(docs, pieces.PieceTable.load(pieces.vocabulary_path()), decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("vocabulary pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
