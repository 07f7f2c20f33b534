"""Reversible masking of personal text columns.

Base64 hides an address from a casual reader of the table; it is an encoding, not
protection, and decoding it gives the original value back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base64_mask(c: Column | str, default: str | None = "no_email") -> Column:
    """Base64 of the UTF-8 bytes of ``c`` on one line; null first becomes ``default``."""
    c = F.col(c) if isinstance(c, str) else c
    source = F.coalesce(c, F.lit(default)) if default is not None else c
    # Spark may wrap long Base64 text every 76 characters; the stored form is one line.
    return F.regexp_replace(F.base64(F.encode(source, "UTF-8")), r"[\r\n]", "")


def base64_unmask(c: Column | str) -> Column:
    """Inverse of ``base64_mask`` (the default placeholder stays as it is)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.decode(F.unbase64(c), "UTF-8")
