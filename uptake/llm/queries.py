"""Corpus jobs over a folder of tables: each reads whole tables, applies one operator and returns its full result.

Models learn from a fixed share of the documents, chosen by a checksum of the
document's id; `held_out` marks the others, on which results can be judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import languages, leaks, nearcopies, pieces, quality, repeats, toxicity, urls, vectors
from uptake.sources.scratch import stored

#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Which parts of the web are wanted whatever their names say.
URL_RULES = (urls.Rule("net/", True), urls.Rule("example.net/en/", False), urls.Rule("example.com/de/", True), urls.Rule("org/fr/", False))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity by compression distance; two thirds of the labelled ones are learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out(3)))
    scored = docs.select("doc_id", held_out(3).alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def piece_encoding(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document in SentencePiece pieces and decode them again: doc_id, pieces, text."""
    pieces_of = pieces.PieceTable.load(vocabulary or pieces.vocabulary_path())
    return pieces.encode_pieces(table(spark, folder, "documents"), pieces_of, decoded=True)


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every repeated 400-byte string from the documents and describe what is left of each."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, length=400).select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose weighted five-word shingles agree by 0.8 or more: doc_id, group_id, kept."""
    return nearcopies.near_copy_groups(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that documents hold: doc_id, item_id, similarity, first_word."""
    return leaks.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; two thirds of the documents are learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = languages.language(languages.fit_languages(docs.where(~held_out(3))))
    predicted = docs.select("doc_id", held_out(3).alias("held_out"), found.alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document: 0 poor, 1 sound but toxic, 2 sound.

    Returns doc_id, held_out, the expected grade, the probability of at least
    grade 1 and of grade 2, and kept: whether the text is likelier sound than poor.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    ratings = table(spark, folder, "labels").where(~held_out(3)).select("doc_id", grade.alias("grade"))
    tails = quality.quality_tails(quality.fit_quality(docs, ratings, grades=3))
    graded = docs.select("doc_id", held_out(3).alias("held_out"), tails.alias("tails"))
    return graded.select(
        "doc_id", "held_out", (F.col("tails")[0] + F.col("tails")[1]).alias("expected_grade"),
        F.col("tails")[0].alias("at_least_1"), F.col("tails")[1].alias("at_least_2"), (F.col("tails")[0] >= 0.5).alias("kept"),
    )


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link the embeddings of each label whose cosine is 0.93 or more: vec_id, n_links, component_id, kept."""
    return vectors.linked_vectors(table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page by its URL: by rules, else by the words in its host and path."""
    return urls.judge_urls(table(spark, folder, "pages"), URL_RULES)
