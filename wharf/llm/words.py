"""Word and frame helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A landed table."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


#: Lower-cases A-Z and leaves every other byte of UTF-8 text as it is.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: The same, and turns every ASCII byte that is neither letter nor digit into a space.
ALNUM_ASCII = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER_ASCII)


def space_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    return text.encode().split() if text else []


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, as UTF-8."""
    return text.encode().translate(ALNUM_ASCII).split() if text else []
