"""Account corrections dropped as CSV files, applied to the account dimension.

Each CSV line is validated: account ids are digits (a trailing ``.0`` from a spreadsheet
is accepted), balances may carry thousands separators and at most two decimals. Valid
lines of known accounts correct the dimension column by column: the latest line with
a value wins, by (drop time, file, line). The winning value per account is found with
one aggregate, so an account corrected in many files is reduced before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.common import load_time, table, ts_lit, warehouse_for
from wharf.sinks.audit import RunLog
from wharf.sinks.warehouse import Warehouse
from wharf.sources.tables import SCHEMAS

ACCOUNT_ID_PATTERN = r"^[0-9]+(\.0)?$"
BALANCE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"
DIMENSION_COLUMNS = ["account_id", "account_name", "segment", "region", "arr_balance",
                     "currency", "is_active", "updated_at"]


def _trim(c: str) -> Column:
    return F.trim(F.col(c))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed, validated adjustment lines with ``valid`` and ``reason``."""
    acct, seg, bal = _trim("account_id"), _trim("segment"), F.regexp_replace(_trim("balance"), ",", "")
    acct_ok = F.coalesce(acct.rlike(ACCOUNT_ID_PATTERN), F.lit(False))
    bal_empty = F.col("balance").isNull() | (_trim("balance") == "")
    bal_ok = bal_empty | F.coalesce(bal.rlike(BALANCE_PATTERN), F.lit(False))
    parsed = lines.select(
        "file_name", "line_no", "dropped_at",
        F.when(acct_ok, F.regexp_replace(acct, r"\.0$", "").try_cast("bigint")).alias("account_id"),
        F.when(seg != "", seg).alias("segment"),
        F.when(bal_ok & ~bal_empty, bal.try_cast("decimal(18,2)")).alias("balance"),
        (acct_ok & bal_ok).alias("valid"),
        F.when(~acct_ok, F.lit("bad_account_id")).when(~bal_ok, F.lit("bad_balance")).alias("reason"))
    return parsed


def corrections(parsed: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per known account, the winning segment and balance; and the lines not applied."""
    known = accounts.select("account_id")
    valid = parsed.where("valid")
    applied = valid.join(known, "account_id", "left_semi")
    unknown = (valid.join(known, "account_id", "left_anti")
               .withColumn("reason", F.lit("unknown_account")))
    rejected = parsed.where(~F.col("valid")).unionByName(unknown)
    order = [F.col("dropped_at"), F.col("file_name"), F.col("line_no")]
    per = applied.groupBy("account_id").agg(
        F.max(F.when(F.col("segment").isNotNull(), F.struct(*order, F.col("segment").alias("v"))))
        .alias("seg"),
        F.max(F.when(F.col("balance").isNotNull(), F.struct(*order, F.col("balance").alias("v"))))
        .alias("bal"))
    return per, rejected


def apply_adjustments(accounts: DataFrame, per: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The dimension with corrections applied; corrected accounts take the load time."""
    j = accounts.join(per, "account_id", "left")
    touched = F.col("seg").isNotNull() | F.col("bal").isNotNull()
    return j.select(
        "account_id", "account_name", F.coalesce(F.col("seg.v"), F.col("segment")).alias("segment"),
        "region", F.coalesce(F.col("bal.v"), F.col("arr_balance")).cast("decimal(18,2)").alias("arr_balance"),
        "currency", "is_active",
        F.when(touched, ts_lit(loaded_at)).otherwise(F.col("updated_at")).alias("updated_at"))


def adjustment_csv_validation(spark: SparkSession, base_dir: str,
                              warehouse: Warehouse | None = None) -> DataFrame:
    """Parse dropped lines into typed values; invalid lines go to quarantine with a reason."""
    wh = warehouse_for(spark, warehouse)
    parsed = parse_lines(table(spark, base_dir, "account_adjustments")).drop("dropped_at")
    wh.replace("adjustment_lines", parsed)
    lines = wh.read("adjustment_lines")
    wh.replace("adjustment_quarantine", lines.where(~F.col("valid")))
    return lines


def adjustment_load(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
                    run_id: int | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Apply the dropped lines to the account dimension and publish it in one replace."""
    wh = warehouse_for(spark, warehouse)
    accounts = table(spark, base_dir, "accounts")
    lines = table(spark, base_dir, "account_adjustments")
    return load_adjustment_lines(wh, accounts, lines, run_id, loaded_at)


def load_adjustment_lines(wh: Warehouse, accounts: DataFrame, lines: DataFrame,
                          run_id: int | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Stage parsed lines, quarantine rejects, publish the corrected dimension."""
    with RunLog(wh, "adjustment_load", run_id) as log:
        log.step("stage lines", wh.replace("adjustment_stage", parse_lines(lines)))
        staged = wh.read("adjustment_stage")
        per, rejected = corrections(staged, accounts)
        log.step("quarantine", wh.append("adjustment_quarantine", rejected.drop("dropped_at")))
        n = wh.replace("accounts", apply_adjustments(accounts, per, load_time(loaded_at)))
        log.step("load data to database", n)
        log.records = n
    return wh.read("accounts")


def file_outcomes(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per dropped file: how many of its lines were invalid, named an unknown account, set an
    account's final segment or balance, or had no effect. ``lines`` are as ``parse_lines`` returns them."""
    per, _ = corrections(lines, accounts)
    line = [F.struct(F.col(w)["file_name"].alias("file_name"), F.col(w)["line_no"].alias("line_no")) for w in ("seg", "bal")]
    winners = (per.select(F.inline(F.array(*line))).where("file_name IS NOT NULL").distinct()
               .withColumn("_wins", F.lit(True)))
    known = accounts.select(F.col("account_id")).distinct().withColumn("_known", F.lit(True))
    judged = lines.join(known, "account_id", "left").join(winners, ["file_name", "line_no"], "left")
    ok, is_known, wins = F.col("valid"), F.col("_known").isNotNull(), F.col("_wins").isNotNull()
    return judged.groupBy("file_name").agg(
        F.min("dropped_at").alias("dropped_at"), F.count(F.lit(1)).alias("lines"), F.count_if(~ok).alias("invalid_lines"),
        F.count_if(ok & ~is_known).alias("unknown_lines"), F.count_if(ok & is_known & wins).alias("effective_lines"),
        F.count_if(ok & is_known & ~wins).alias("idle_lines"))


def load_adjustment_folders(wh: Warehouse, accounts: DataFrame, inbox: str, succeeded_dir: str) -> DataFrame:
    """Load all files dropped in ``inbox``, publish the corrected accounts, then move the files to
    ``succeeded_dir``; returns what became of each file's lines.

    A dropped file is a folder ``file_name=<name>`` of Parquet rows. A load that fails leaves all of
    them in place for the next one.
    """
    spark = wh.spark
    dropped = spark.read.schema(SCHEMAS["account_adjustments"]).parquet(inbox)
    folders = sorted({path.rsplit("/", 1)[0] for path in dropped.inputFiles()})
    load_adjustment_lines(wh, accounts, dropped)
    wh.append("adjustment_file_outcomes", file_outcomes(wh.read("adjustment_stage"), accounts))
    move_loaded_files(spark, folders, succeeded_dir)
    return wh.read("adjustment_file_outcomes")


def move_loaded_files(spark: SparkSession, paths: list[str], succeeded_dir: str) -> list[str]:
    """Move each loaded file into ``succeeded_dir`` (Hadoop file system rename)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    moved = []
    for p in paths:
        src = jvm.org.apache.hadoop.fs.Path(p)
        fs = src.getFileSystem(conf)
        dst_dir = jvm.org.apache.hadoop.fs.Path(succeeded_dir)
        fs.mkdirs(dst_dir)
        dst = jvm.org.apache.hadoop.fs.Path(dst_dir, src.getName())
        if fs.rename(src, dst):
            moved.append(dst.toString())
    return moved


def adjustment_inbox_load(spark: SparkSession, inbox_dir: str, succeeded_dir: str,
                          accounts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load every CSV in ``inbox_dir`` into the dimension, then move the files to
    ``succeeded_dir`` so the next run does not load them again."""
    from wharf.sources.files import read_csv_files
    lines = read_csv_files(spark, inbox_dir)
    files = [r["path"] for r in spark.read.text(inbox_dir, wholetext=True)
             .select(F.col("_metadata.file_path").alias("path")).collect()]
    out = load_adjustment_lines(warehouse, accounts, lines)
    move_loaded_files(spark, files, succeeded_dir)
    return out


# -- reference SQL (DuckDB) -----------------------------------------------------------------

_PARSED_LINES_SQL = r"""
WITH t AS (
  SELECT file_name, line_no, dropped_at, trim(account_id) AS a, trim(segment) AS s,
    replace(trim(balance), ',', '') AS b
  FROM account_adjustments
), v AS (
  SELECT *, coalesce(regexp_full_match(a, '[0-9]+(\.0)?'), false) AS a_ok,
    (b IS NULL OR b = '' OR coalesce(regexp_full_match(b, '-?[0-9]+(\.[0-9]{1,2})?'), false)) AS b_ok
  FROM t
)
SELECT file_name, line_no, dropped_at,
  CASE WHEN a_ok THEN TRY_CAST(regexp_replace(a, '\.0$', '') AS BIGINT) END AS account_id,
  nullif(s, '') AS segment,
  CASE WHEN b_ok AND b <> '' THEN CAST(b AS DECIMAL(18,2)) END AS balance,
  a_ok AND b_ok AS valid,
  CASE WHEN NOT a_ok THEN 'bad_account_id' WHEN NOT b_ok THEN 'bad_balance' END AS reason
FROM v
"""

ADJUSTMENT_FILE_OUTCOMES_SQL = rf"""
WITH p AS ({_PARSED_LINES_SQL}),
known AS (SELECT * FROM p WHERE valid AND account_id IN (SELECT account_id FROM accounts)),
winners AS (
  SELECT file_name, line_no FROM known WHERE segment IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY dropped_at DESC, file_name DESC, line_no DESC) = 1
  UNION SELECT file_name, line_no FROM known WHERE balance IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY dropped_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT file_name, min(dropped_at) AS dropped_at, count(*) AS lines, count_if(NOT valid) AS invalid_lines,
  count_if(valid AND (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM known)) AS unknown_lines,
  count_if((file_name, line_no) IN (SELECT (file_name, line_no) FROM winners)) AS effective_lines,
  count_if((file_name, line_no) IN (SELECT (file_name, line_no) FROM known)
    AND (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM winners)) AS idle_lines
FROM p GROUP BY file_name
"""

ADJUSTMENT_LINES_SQL = f"""
SELECT file_name, line_no, account_id, segment, balance, valid, reason FROM ({_PARSED_LINES_SQL})
"""

ADJUSTED_ACCOUNTS_SQL = rf"""
WITH p AS ({_PARSED_LINES_SQL}),
ok AS (SELECT * FROM p WHERE valid AND account_id IN (SELECT account_id FROM accounts)),
seg AS (SELECT account_id, arg_max(segment, (dropped_at, file_name, line_no)) AS segment
        FROM ok WHERE segment IS NOT NULL GROUP BY 1),
bal AS (SELECT account_id, arg_max(balance, (dropped_at, file_name, line_no)) AS balance
        FROM ok WHERE balance IS NOT NULL GROUP BY 1)
SELECT a.account_id, a.account_name, coalesce(seg.segment, a.segment) AS segment, a.region,
  coalesce(bal.balance, a.arr_balance)::DECIMAL(18,2) AS arr_balance, a.currency, a.is_active,
  a.updated_at
FROM accounts a LEFT JOIN seg USING (account_id) LEFT JOIN bal USING (account_id)
"""
