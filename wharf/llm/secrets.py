"""Find secrets in documents, and tell live ones from widely copied examples.

Patterns find candidates in the whole text. Each is hashed, and Spark counts in how many
distinct repositories, and with how many distinct owners, every candidate occurs in the whole
corpus: an example key from a manual is copied everywhere, while a real one stays with its
owner and the few who copied from there. Every finding is reported; whether it is live or an
example is said beside it and takes nothing away.

All of it is built from Spark's own functions. Null and empty texts hold no secrets. Documents
of a null source form one repository and owner. Repeated rows are reported each, and count once as
an owner. Positions are characters from 0, the end exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.words import table
from wharf.session import stored

#: Base kinds in the order in which they are listed: pattern, and what a match must be.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A shorter run could not pass, so the least length stands in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Formats that services document for their tokens: code hosting, payment, chat, web tokens.
SERVICE = (r"gh[pousr]_[A-Za-z0-9]{36,}|[rs]k_live_[A-Za-z0-9]{16,}|xox[abprs]-[A-Za-z0-9-]{10,}"
           r"|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "service": SERVICE}
BASE_KINDS = ("assign", "access", "hex")
#: A secret is a widely copied example with more owners than this, or with several owners and more repositories.
MAX_OWNERS = 4
MAX_REPOSITORIES = 10


#: Matches whose spans are listed together before they join those of the text.
RUN = 128


def spans_of(text: Column, kind: str, pattern: str) -> Column:
    """``(start, kind, end, value)`` of every match. A match starts where the pieces between
    the matches and the earlier matches end.

    Adding to a list copies it, so spans are first listed in short runs: a text with very many
    matches then takes little longer for each of them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rank = list(KINDS).index(kind)

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["piece"])
        end = start + F.length(pair["match"])
        return F.struct(end.alias("at"), F.array_append(done["spans"], F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
            pair["match"].alias("value"))).alias("spans"))

    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")
    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("piece"), found.alias("match"))
    # Taken from a list of one, so that the text is searched once and not for every run.
    runs = F.transform(F.array(pairs), lambda p: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(p), F.lit(1)), F.lit(RUN)), lambda first: F.slice(p, first, RUN)))[0]

    def add_run(done: Column, run: Column) -> Column:
        # A list of one, so that the run is worked out once.
        own = F.array(F.aggregate(run, F.struct(done["at"].alias("at"), empty.alias("spans")), step))
        return F.transform(own, lambda r: F.struct(r["at"].alias("at"), F.array_append(done["runs"], r["spans"]).alias("runs")))[0]

    none = F.array().cast("array<array<struct<start:int,rank:int,kind:string,end:int,value:string>>>")
    spans = F.flatten(F.aggregate(runs, F.struct(F.lit(0).alias("at"), none.alias("runs")), add_run)["runs"])
    if kind == "assign":
        spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["value"], pattern, 2)) >= 6)
    # Most texts have no match and need no more than this test.
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(empty)


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the candidates of all kinds in ``_found``, in order of start and kind."""
    return docs.withColumn("_found", F.array_sort(reduce(
        lambda a, b: F.concat(a, b), [spans_of(F.col(text_col), k, p) for k, p in KINDS.items()])))


def ownership(candidates: DataFrame) -> DataFrame:
    """``(hash, n_repositories, n_owners)`` from candidates ``(hash, repository, owner)``.

    Copies are dropped before the count, on the map side first, so that an example found in
    a third of all documents is no larger group than its repositories."""
    seen = candidates.select("hash", "repository", "owner").distinct()
    return seen.groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("n")).groupBy("hash").agg(
        F.sum("n").alias("n_repositories"), F.count(F.lit(1)).alias("n_owners"))


def classify(docs: DataFrame, repository: Column, owner: Column, max_owners: int = MAX_OWNERS,
             max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """``(doc_id, spans)``, one row per row of ``docs``; each span says how many repositories
    and owners have it and whether it is ``live``: of a single owner, or not widely copied."""
    live = (F.col("n_owners") == 1) | ((F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories))
    scanned = stored(scan(docs).select("doc_id", repository.alias("repository"), owner.alias("owner"), "_found")
                     .withColumn("row", F.monotonically_increasing_id()), "candidates")
    each = scanned.select("row", "repository", "owner", F.explode("_found").alias("span")).withColumn(
        "hash", F.sha2(F.when(F.col("span.kind") == "assign", F.regexp_extract("span.value", ASSIGN, 2))
                       .otherwise(F.col("span.value")), 256))
    owners = stored(ownership(each), "ownership")
    judged = each.join(owners, "hash").groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "span.start", "span.rank", "span.kind", "span.end", "hash", "n_repositories", "n_owners",
        live.alias("live")))).alias("spans"))
    return scanned.select("row", "doc_id").join(judged, "row", "left").select("doc_id", "spans")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of every document, and which of them are live. Its source is the owner, and the source's documents in
    one language a repository."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "source", "lang")
    found = classify(docs, F.struct("source", "lang"), F.col("source"))
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    base = F.filter(spans, lambda s: s["kind"] != "service")
    kinds = F.transform(spans, lambda s: s["kind"])
    count = {k: (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long") for k in BASE_KINDS}
    return found.select("doc_id", *[n.alias(f"n_{k}") for k, n in count.items()],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"),
                        _listed(F.filter(spans, lambda s: s["live"])).alias("live_spans"))
