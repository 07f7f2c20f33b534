"""Text helpers: list printing, id repair, prefixes, code labels and empty-value sentinels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def list_to_text(c: Column | str, sep: str = ", ", quote: str | None = None) -> Column:
    """Print an array without brackets: ``1, 2`` (or ``'a', 'b'`` with ``quote="'"``).

    Elements keep array order; an empty array gives ``''`` and a null array null.
    """
    c = _c(c)
    items = F.transform(c, lambda x: x.cast("string"))
    if quote:
        items = F.transform(items, lambda x: F.concat(F.lit(quote), x, F.lit(quote)))
    return F.array_join(items, sep)


def concat_non_null(cols: Iterable[Column | str], sep: str = ", ") -> Column:
    """Join the non-null values with ``sep``; all null gives ``''``."""
    return F.concat_ws(sep, *[_c(c) for c in cols])


def normalize_id(c: Column | str) -> Column:
    """An id as text without the trailing ``.0`` a float round trip leaves."""
    c = _c(c)
    return F.regexp_replace(F.trim(c.cast("string")), r"\.0$", "")


def nullify(c: Column | str, sentinels: Iterable[str] = ("",)) -> Column:
    """Whole-cell sentinel values (``''`` by default) become null."""
    c = _c(c)
    return F.when(c.isin(list(sentinels)), F.lit(None).cast("string")).otherwise(c)


def has_prefix(c: Column | str, prefix: str) -> Column:
    """Case-sensitive test that ``c`` starts with ``prefix``."""
    return _c(c).startswith(prefix)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """``c`` without a leading ``prefix`` (unchanged when it lacks one)."""
    c = _c(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def with_prefix(c: Column | str, prefix: str) -> Column:
    """``prefix`` followed by ``c``."""
    return F.concat(F.lit(prefix), _c(c))


def decode_code(c: Column | str, mapping: Mapping[str, str], default: str = "Unknown") -> Column:
    """Map a code to its label; codes outside ``mapping`` give ``default``."""
    c = _c(c)
    out = None
    for code, label in mapping.items():
        out = (F.when(c == code, F.lit(label)) if out is None
               else out.when(c == code, F.lit(label)))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
