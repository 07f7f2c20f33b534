"""Landed API pages.

Paged APIs are fetched by a lander that stores each reply as one row (page id, source,
resource, page number, fetch time, status, body). Parsing happens here, in Spark: a page
is usable when it returned 200 and its body is JSON; its records are the elements of the
array named after the resource (cursor-paged helpdesk API) or ``data`` (numbered tracker
API). Reading pages this way is parallel, and retries or refetches are resolved by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.json import member, parse_json_text, records_at

#: Name of the record array in a page body, per API.
RECORD_ARRAY = {"tracker": "data"}


def with_payload(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body) and ``usable`` (status 200 and JSON)."""
    doc = parse_json_text("body")
    return (pages.withColumn("doc", doc)
            .withColumn("usable", (F.col("status_code") == 200) & F.col("doc").isNotNull()))


def usable_pages(pages: DataFrame) -> DataFrame:
    """Pages with status 200 whose body parses as JSON, with the parsed body as ``doc``."""
    return with_payload(pages.where(F.col("status_code") == 200)).where("usable")


def record_array_name(source: str, resource: str) -> str:
    """The member holding a page's records: ``data`` for tracker pages, else the resource."""
    return RECORD_ARRAY.get(source, resource)


def page_records(pages: DataFrame, source: str, resource: str) -> DataFrame:
    """One row per record of the usable pages of ``(source, resource)``.

    Columns: ``page_id``, ``fetched_at`` and ``record`` (a variant).
    """
    usable = usable_pages(pages.where((F.col("source") == source) & (F.col("resource") == resource)))
    return usable.select(
        "page_id", "fetched_at",
        F.explode(records_at("doc", [record_array_name(source, resource)])).alias("record"))


def typed_record(record: str, columns: list[tuple[str, str]]) -> list:
    """Typed members of a record variant; ``timestamp`` members are ISO text read as UTC."""
    return [member(record, [name], type_).alias(name) for name, type_ in columns]


def latest_record_per_id(records: DataFrame, columns: list[tuple[str, str]],
                         id_col: str = "id") -> DataFrame:
    """One row per record id: the record from the latest fetch, then the greatest page id.

    A single aggregate with a map-side partial step, so a repeated or hot id is reduced
    before the shuffle instead of being sorted in one task.
    """
    typed = records.select("page_id", "fetched_at", *typed_record("record", columns))
    names = [n for n, _ in columns]
    winner = F.max_by(F.struct(*[F.col(f"`{n}`") for n in names]),
                      F.struct("fetched_at", "page_id"))
    return (typed.where(F.col(id_col).isNotNull())
            .groupBy(id_col).agg(winner.alias("r"))
            .select(*[F.col("r")[n].alias(n) for n in names]))
