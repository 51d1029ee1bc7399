"""Jobs over the text tables of a folder; each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from . import decontamination, jaccard_join, neighbours, packing, page_text, quality, ranked_search, secret_scan, token_files, toxicity
from .common import held_out, stored, table


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, one row per piece with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json", tokenizers))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in 10-word passages of benchmark items, and which items they are."""
    docs, items = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    return decontamination.contamination_digest(decontamination.find_benchmark_passages(docs, items))


def token_archive(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents as compressed token files, read them back and list each document's place."""
    path = run_folder(spark, "token_archive")
    token_files.write_token_files(table(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json", tokenizers))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    measured = stored(quality.measure_quality(table(spark, folder, "documents").select("doc_id", "text")), "quality")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(measured.join(labels, "doc_id").where(~held_out()))
    scored = quality.score_quality(measured, model).withColumn("held_out", held_out())
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest doc_id."""
    return jaccard_join.similar_documents(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials."""
    return secret_scan.secret_digest(secret_scan.find_secrets(table(spark, folder, "documents").select("doc_id", "text")))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by weighted common terms."""
    return ranked_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without menus, adverts and the like."""
    pages = table(spark, folder, "pages")
    texts = pages.select("page_id", "url", page_text.main_text("html", page_text.fit_main_text(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
