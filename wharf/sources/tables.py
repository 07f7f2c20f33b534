"""Landed tables, read as Parquet against declared schemas.

A job names the folder that holds ``<table>.parquet`` and the table; reading with a
declared schema keeps a drifting source from silently changing a job's output, and
lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_FIELDS = "array<struct<id:bigint,value:string>>"
_VIA = "struct<channel:string,source:struct<from_:struct<ticket_id:bigint>,rel:string>>"
_ASSOC = "struct<id:string,source_id:string,target_id:string>"
_STAGE = ("struct<id:string,name:string,status:string,is_active:boolean,order:int,"
          "workspace_id:string,created_at:timestamp,updated_at:timestamp,created_by_type:string,"
          "created_by_id:string,updated_by_type:string,updated_by_id:string>")

#: Declared schemas of the operational tables the jobs read.
SCHEMAS: dict[str, str] = {
    "tickets": (
        "id bigint, created_at timestamp, updated_at string, synced_at timestamp, type string, "
        "subject string, description string, priority string, status string, requester_id bigint, "
        "assignee_id bigint, organization_id bigint, group_id bigint, tags array<string>, "
        "collaborator_ids array<bigint>, follower_ids array<bigint>, email_cc_ids array<bigint>, "
        f"sharing_agreement_ids array<bigint>, followup_ids array<bigint>, fields {_FIELDS}, "
        f"via {_VIA}, is_public boolean, due_at timestamp"),
    "ticket_fields": (
        "id bigint, title string, type string, active boolean, required boolean, position int, "
        "description string, created_at timestamp, updated_at timestamp"),
    "detail_replies": (
        "reply_id bigint, ticket_id bigint, endpoint string, requested_at timestamp, "
        "status_code int, body string"),
    "people": (
        "id bigint, name string, email string, role string, organization_id bigint, "
        "created_at timestamp, updated_at string, tags array<string>, "
        "photo struct<content_url:string,thumbnails:array<string>>, time_zone string, "
        "suspended boolean"),
    "organizations": (
        "id bigint, name string, created_at timestamp, updated_at string, "
        "domain_names array<string>, tags array<string>, group_id bigint, details string, "
        "notes string, organization_fields "
        "struct<manager_email:string,segment:string,account_number:string>"),
    "api_pages": (
        "page_id bigint, source string, resource string, page_no int, fetched_at timestamp, "
        "status_code int, body string"),
    "projects": (
        "id string, title string, status string, deal_amount decimal(18,2), start_date date, "
        "due_date date, customer_id string, stage_id string, workspace_id string, "
        "result_id string, created_at timestamp, updated_at timestamp, "
        "bridges array<struct<service:string,type:string,resource_id:string>>, "
        "tags array<struct<id:string,label:string,color:string,created_at:timestamp,"
        f"updated_at:timestamp,association:{_ASSOC}>>, "
        "territories array<struct<id:string,name:string,color:string,created_at:timestamp,"
        f"updated_at:timestamp,association:{_ASSOC}>>, "
        "stage_history array<struct<id:string,project_id:string,stage_from_id:string,"
        "stage_to_id:string,status_from:string,status_to:string,days:int,created_at:timestamp,"
        "updated_at:timestamp,created_by_type:string,created_by_id:string,"
        f"updated_by_type:string,updated_by_id:string,stage_from:{_STAGE},stage_to:{_STAGE}>>, "
        "result struct<id:string,value:string,status:string,created_at:timestamp,"
        "updated_at:timestamp>, "
        "result_reasons array<struct<id:string,title:string,created_at:timestamp,"
        "updated_at:timestamp>>, page_no int"),
    "planned_revenue": (
        "id bigint, revenueplan bigint, plannedperiod bigint, postingperiod bigint, "
        "amount decimal(18,2), journal bigint, isrecognized string, dateexecuted date, "
        "lastmodifieddate timestamp"),
    "accounting_periods": (
        "id bigint, periodname string, startdate date, enddate date, isposting string, "
        "isquarter string, isyear string, parent bigint"),
    "accounts": (
        "account_id bigint, account_name string, segment string, region string, "
        "arr_balance decimal(18,2), currency string, is_active boolean, updated_at timestamp"),
    "account_adjustments": (
        "file_name string, line_no int, dropped_at timestamp, account_id string, "
        "segment string, balance string, comment string"),
    "catalog_columns": (
        "table_schema string, table_name string, column_name string, typname string, "
        "attnum int, relkind string"),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read the landed table ``name`` from ``base_dir``, with its declared schema if it has one."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
