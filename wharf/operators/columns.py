"""Redaction of whole columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.names import col


def redact(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Blank free-text columns but keep them, with their types, in the schema."""
    blank = set(columns)
    return df.select(*[
        (F.lit(None).cast(f.dataType) if f.name in blank else col(f.name)).alias(f.name)
        for f in df.schema.fields])
