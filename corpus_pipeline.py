"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)`` and works on all rows that its predecessor kept. Results are written
as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm.common import stored
from tickwise.llm.stages import drop_contaminated, drop_near_duplicates, drop_toxic, pack, redact_secrets

STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '_')}")
    return docs
