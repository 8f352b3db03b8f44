"""Explicit schemas for the landed export tables and a typed reader.

Reading with a declared schema keeps jobs independent of file inference and
lets Parquet prune nested columns the plan never touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_RUN = (
    "struct<id:bigint,suite_id:bigint,name:string,config:string,created_on:bigint,"
    "completed_on:bigint,passed_count:bigint,failed_count:bigint,blocked_count:bigint,"
    "retest_count:bigint>"
)

_WORK_ITEM_FIELDS = (
    "struct<summary:string,created:string,updated:string,statuscategorychangedate:string,"
    "labels:array<string>,status:struct<name:string>,priority:struct<name:string>,"
    "issuetype:struct<name:string>,project:struct<key:string,name:string>,"
    "parent:struct<key:string>,assignee:struct<emailAddress:string>,"
    "reporter:struct<displayName:string,emailAddress:string>,subtasks:array<struct<key:string>>,"
    "issuelinks:array<struct<outwardIssue:struct<key:string>,inwardIssue:struct<key:string>>>,"
    "story_points:double,release_train:struct<value:string>,eng_team:struct<value:string>,"
    "tested_trains:string,product:array<struct<value:string>>,timeline:string>"
)

DDL = {
    "test_cases": (
        "id bigint, project_id bigint, project_name string, platform string, suite_id bigint, "
        "suite_name string, title string, custom_sub_test_suites array<bigint>, "
        "custom_automation_status bigint, custom_automation_coverage bigint, labels array<string>, "
        "updated_on bigint, seq bigint"
    ),
    "test_plans": (
        "id bigint, project_id bigint, name string, created_by bigint, created_on bigint, "
        "completed_on bigint, passed_count bigint, failed_count bigint, blocked_count bigint, "
        "retest_count bigint, untested_count bigint, "
        f"entries array<struct<suite_id:bigint,runs:array<{_RUN}>>>, seq bigint"
    ),
    "test_results": (
        "id bigint, run_id bigint, test_id bigint, case_id bigint, title string, status_id bigint, "
        "elapsed string, created_by bigint, created_on bigint, seq bigint"
    ),
    "milestones": (
        "id bigint, project_id bigint, name string, description string, started_on bigint, "
        "completed_on bigint, is_completed boolean, url string"
    ),
    "work_items": f"key string, fields {_WORK_ITEM_FIELDS}, seq bigint",
    "worklogs": (
        "id string, issue_key string, author struct<displayName:string,accountId:string>, "
        "timeSpent string, timeSpentSeconds bigint, started string, comment string"
    ),
    "bugs": (
        "id bigint, type string, summary string, product string, severity string, priority string, "
        "status string, resolution string, whiteboard string, cf_qa_whiteboard string, "
        "keywords array<string>, assigned_to string, depends_on array<bigint>, creation_time string, "
        "last_change_time string, cf_last_resolved string, "
        "flags array<struct<id:bigint,type_id:bigint,name:string,status:string,setter:string,"
        "creation_date:string,modification_date:string>>, release_status map<string,string>, "
        "history array<struct<when:string,who:string,"
        "changes:array<struct<field_name:string,added:string,removed:string>>>>, seq bigint"
    ),
    "sessions": (
        "session_id bigint, project string, package string, environment string, release string, "
        "user_id bigint, ts timestamp, crashed boolean, received_at timestamp"
    ),
    "crash_events": (
        "event_id bigint, project string, environment string, release string, issue_id string, "
        "short_id string, title string, culprit string, issue_status string, for_review boolean, "
        "user_id bigint, ts timestamp, received_at timestamp"
    ),
    "trains": "calendar string, version string, major bigint, release_date date",
    "builds": (
        "app string, build_number bigint, branch string, status bigint, status_text string, "
        "triggered_workflow string, triggered_by string, triggered_at string, finished_at string, "
        "received_at timestamp"
    ),
    "repo_issues": (
        "project string, number bigint, title string, state string, html_url string, "
        "created_at string, updated_at string, closed_at string, user struct<login:string>, "
        "assignee struct<login:string>, author_association string, labels array<struct<name:string>>, "
        "pull_request struct<merged_at:string>, seq bigint"
    ),
    "api_pages": (
        "fetch_id bigint, page_no bigint, paging string, items_key string, http_status bigint, next_url string, "
        "body string, seq bigint"
    ),
    "users": "project_id bigint, name string, email string, is_active boolean, role string, seq bigint",
    "ci_tasks": (
        "id bigint, product string, kind string, device string, ts timestamp, seconds double, tests bigint, "
        "failed bigint, flaky bigint, seq bigint"
    ),
    "incidents": "id bigint, platform string, severity string, ts timestamp, seq bigint",
}



def schema_of(name: str) -> StructType:
    """The declared schema of an export table (needs an active session to parse)."""
    return StructType.fromDDL(DDL[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed export table with its declared schema."""
    return spark.read.schema(DDL[name]).parquet(table_path(tables_dir, name))
