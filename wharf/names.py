"""Quoting for column and table names that contain dots, spaces or back-quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Back-quote one identifier part, doubling inner back-quotes."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that takes ``name`` literally, dots and spaces included."""
    return F.col(quote(name))
