"""The steps of the corpus pipeline. All but the last return the columns of ``docs``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import held_out, stored, table
from .decontamination import find_benchmark_passages
from .jaccard_join import similar_documents
from .jobs import vocabulary
from .packing import pack_documents
from .secret_scan import find_secrets, redact
from .toxicity import fit_toxicity, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents scored as toxic (0.5 or more), by a model learned from the labels of four fifths of them."""
    model = fit_toxicity(docs, table(spark, folder, "labels").where(~held_out()))
    return docs.where(toxicity("text", model) < 0.5)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells rows apart, and its name. Rows are known by their place in the files.

    Tables that do not come straight from files are written first.
    """
    key = "row"
    while key in docs.columns:
        key += "_"
    if "_metadata" not in docs.columns:
        try:
            return docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(key)), key
        except AnalysisException:
            pass
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "numbered"), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate class: that with the smallest doc_id, if any has one. Repeated rows are copies too."""
    rows, key = numbered(docs)
    classes = stored(similar_documents(rows.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id"), "classes")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key].alias(key)
    kept = classes.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(first).select(key)
    return rows.join(classes.join(kept, key, "left_anti"), key, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove every row that holds a passage of the benchmark."""
    rows, key = numbered(docs)
    found = find_benchmark_passages(rows.select(F.col(key).alias("doc_id"), "text"), table(spark, folder, "benchmark")).where("n_hit > 0")
    return rows.join(found.select(F.col("doc_id").alias(key)), key, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    clean = redact(find_secrets(docs.select("text", F.struct(*docs.columns).alias("row"))))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences of at most 1024 tokens."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))
