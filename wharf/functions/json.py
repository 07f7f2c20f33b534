"""JSON payloads held as text: parse once to a ``VARIANT``, then read members by path.

``parse_json_text`` is null exactly when the text is not one JSON value, which is the test the
loaders use to tell a usable body from a truncated or empty one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _path(path: str | list[str]) -> str:
    parts = path if isinstance(path, list) else [p for p in path.split(".") if p]
    return "$" + "".join("['" + p.replace("'", "\\'") + "']" for p in parts)


def parse_json_text(c: Column | str, strip_apostrophes: bool = False) -> Column:
    """Text to ``VARIANT``; null for null, empty or malformed text."""
    c = _c(c)
    if strip_apostrophes:
        c = F.translate(c, "'", "")
    # The parser stops after the first value; within brackets, text after it is an error.
    boxed = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    return F.when(F.try_variant_get(boxed, "$[1]", "variant").isNull(), F.try_variant_get(boxed, "$[0]", "variant"))


def member(v: Column | str, path: str | list[str], type_: str = "variant") -> Column:
    """Member at ``path`` (dotted, or a list of names) cast to ``type_``; null when absent.

    ``timestamp`` members are ISO text and are parsed as UTC.
    """
    v = _c(v)
    if type_ == "timestamp":
        return F.try_to_timestamp(F.try_variant_get(v, _path(path), "string"))
    return F.try_variant_get(v, _path(path), type_)


def has_member(v: Column | str, name: str) -> Column:
    """True when the object ``v`` has the top-level member ``name`` (even if it is null)."""
    return F.coalesce(F.try_variant_get(_c(v), _path([name]), "variant").isNotNull(), F.lit(False))


def records_at(v: Column | str, path: str | list[str]) -> Column:
    """The array at ``path`` as ``array<variant>``; null when absent or not an array."""
    return F.try_variant_get(_c(v), _path(path), "array<variant>")


def json_text(v: Column | str) -> Column:
    """A variant back as compact JSON text."""
    return F.to_json(_c(v))
