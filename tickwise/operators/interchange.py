"""The four-column text layout of model snapshots that downstream scorers read.

Import turns text into typed arrays and flags malformed rows; export writes the arrays
back as comma-joined numbers that parse to exactly the same doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.textparse import format_numbers
from tickwise.operators.ridge import parse_models

MODEL_COLUMNS = ["param_a", "param_ani", "param_b", "param_theta"]


def import_models(model_text: DataFrame, d: int = 3) -> DataFrame:
    """Every text row parsed: arrays (NULL where malformed), ``ok`` and ``untrained`` flags."""
    return parse_models(model_text, d)


def export_models(models: DataFrame) -> DataFrame:
    """Typed model rows as text: numbers joined by single commas, no brackets or spaces."""
    return models.select("template_id", *[format_numbers(c).alias(c) for c in MODEL_COLUMNS])
