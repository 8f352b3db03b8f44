"""Landed API response pages: records out of envelopes, and a per-fetch audit.

A landed page is one row ``(fetch_id, page_no, body)`` where ``body`` is the
response JSON text. A body may be a keyed envelope ``{<items_key>: [...],
paging fields}``, a bare list, or a single object; an error envelope gives
no records. Pages are parsed in parallel by the executors; no page passes through Spark's driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from qalens.operators.dedup import keep_last
from qalens.session import prepare
from qalens.sources.tables import read_table

# Top-level keys that mark a response as an error rather than data.
ERROR_KEYS = ["errorMessages", "error", "errors"]


def listed_items(body: Column, items_key: Column) -> Column:
    """The records of a parsed body: the list under its key, or the body itself without one; null if that is no list."""
    place = F.when(items_key.isNull(), "$").otherwise(F.concat(F.lit("$."), items_key))
    return F.try_variant_get(body, place, "array<variant>")


def records(pages: DataFrame) -> DataFrame:
    """One row per record of pages with ``items``: its page, its ``position`` there, and the ``item``."""
    return pages.select(*[c for c in ("fetch_id", "page_no", "seq") if c in pages.columns],
                        F.posexplode("items").alias("position", "item"))


def read_pages(pages: DataFrame, items_key: str, item_schema: StructType | str) -> DataFrame:
    """One row per record with its ``fetch_id``, ``page_no``, ``position`` and ``seq``.

    Works on any bodies: records in a list under ``items_key``, a bare list,
    or one object. ``seq`` is the struct (fetch_id, page_no, position), which
    orders records by arrival. An error response has no records, and neither
    has a malformed page; :func:`audit` counts those.
    """
    schema = item_schema if isinstance(item_schema, str) else ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in item_schema.fields)
    body = F.try_parse_json("body")
    failed = reduce(Column.__or__, (F.try_variant_get(body, f"$.{key}", "variant").isNotNull() for key in ERROR_KEYS))
    single = F.when(F.schema_of_variant(body).startswith("OBJECT") & ~failed
                    & F.try_variant_get(body, f"$.{items_key}", "variant").isNull(), F.array(body))
    items = F.coalesce(listed_items(body, F.lit(items_key)), listed_items(body, F.lit(None).cast("string")), single)
    rows = records(pages.select("fetch_id", "page_no", items.alias("items")))
    return rows.withColumn("item", F.try_variant_get("item", "$", f"struct<{schema}>")).select(
        "fetch_id", "page_no", "position", "item.*", F.struct("fetch_id", "page_no", "position").alias("seq"))


def last_pages(pages: DataFrame) -> DataFrame:
    """The last-arrived response for every page of a fetch, with its records and whether it ends the scan.

    ``items`` holds the records, and is null for a malformed page: one that
    failed (a status other than 200), that isn't whole JSON, or that has no
    list where its records should be. How a page tells that it is the last
    depends on the service: a short page, no token or cursor for the next
    one, the announced total reached, or no link to follow. A malformed page
    never ends a scan.
    """
    body = F.try_parse_json("body")

    def number(path: str) -> Column:
        return F.try_variant_get(body, path, "long")

    def absent(path: str) -> Column:
        return F.try_variant_get(body, path, "string").isNull()

    items = F.when(F.col("http_status") == 200, listed_items(body, F.col("items_key")))
    n = F.size("items")
    ends = (
        F.when(F.col("paging") == "short_page", n < number("$.limit"))
        .when(F.col("paging") == "token", F.coalesce(F.try_variant_get(body, "$.isLast", "boolean"), absent("$.nextPageToken")))
        .when(F.col("paging") == "total", F.coalesce(number("$.startAt"), F.lit(0)) + n >= number("$.total"))
        .when(F.col("paging") == "cursor", absent("$.paging.next"))
        .when(F.col("paging") == "link", F.col("next_url").isNull())
    )
    return (
        keep_last(pages, ["fetch_id", "page_no"]).withColumn("items", items)
        .withColumn("ends", F.col("items").isNotNull() & F.coalesce(ends, F.lit(False)))
    )


def audit(pages: DataFrame) -> DataFrame:
    """Per fetch: pages, records and malformed pages, and whether the last page properly ends the scan."""
    return last_pages(pages).groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce(F.size("items"), F.lit(0))).cast("long").alias("records"),
        F.count_if(F.col("items").isNull()).alias("malformed_pages"),
        F.max_by("ends", "page_no").alias("last_page_ends_scan"),
        F.max("page_no").alias("last_page"),
    )


def page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of every landed fetch."""
    return audit(read_table(prepare(spark), tables_dir, "api_pages")).drop("last_page")


def _field(item: Column, name: str, kind: str, result: str) -> Column:
    """A field of a record if it has the JSON type ``kind``, else null."""
    value = F.try_variant_get(item, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value).startswith(kind), F.try_variant_get(item, f"$.{name}", result))


def _label(label: Column) -> Column:
    """The text of a label: itself, or the title or name of an object."""
    title = F.try_variant_get(label, "$.title", "variant")
    unnamed = title.isNull() | (F.schema_of_variant(title) == "VOID")
    named = F.when(unnamed, _field(label, "name", "STRING", "string")).otherwise(_field(label, "title", "STRING", "string"))
    return F.when(F.schema_of_variant(label) == "STRING", label.cast("string")).otherwise(named)


def _whole_number(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("long"))


def complete_fetches(pages: DataFrame) -> DataFrame:
    """The ``fetch_id`` of every scan that ended properly, with all its pages there and none malformed."""
    return audit(pages).where("malformed_pages = 0 and last_page_ends_scan and pages = last_page").select("fetch_id")


def landed_cases(pages: DataFrame) -> DataFrame:
    """The items of all complete case fetches, with the ``id`` of each (null where it has none) and its place."""
    cases = pages.where("items_key = 'cases'")
    return records(last_pages(cases).join(complete_fetches(cases), "fetch_id")).withColumn("id", _field(F.col("item"), "id", "BIGINT", "long"))


def cases_from(pages: DataFrame) -> DataFrame:
    """Typed test cases out of landed pages: the newest copy of each id, from complete fetches only."""
    item = F.col("item")
    rows = landed_cases(pages).where("id is not null")
    newest = rows.groupBy("id").agg(F.max_by("item", F.struct("seq", "position")).alias("item"))
    return newest.select(
        "id", _field(item, "suite_id", "BIGINT", "long").alias("suite_id"), _field(item, "title", "STRING", "string").alias("title"),
        F.transform(_field(item, "custom_sub_test_suites", "ARRAY", "array<variant>"), _whole_number).alias("custom_sub_test_suites"),
        *[_field(item, c, "BIGINT", "long").alias(c) for c in ("custom_automation_status", "custom_automation_coverage")],
        F.transform(_field(item, "labels", "ARRAY", "array<variant>"), _label).alias("labels"),
        _field(item, "updated_on", "BIGINT", "long").alias("updated_on"),
    )


def case_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test-case export built from landed pages; ``reports.case_export`` stores it."""
    return cases_from(read_table(prepare(spark), tables_dir, "api_pages"))


def quarantined(pages: DataFrame) -> DataFrame:
    """What a case export leaves out, with the reason: malformed pages, and items without an id."""
    broken = last_pages(pages.where("items_key = 'cases'")).where("items is null").select(
        "fetch_id", "page_no", F.lit(None).cast("int").alias("position"), F.lit("malformed page").alias("reason"), "body")
    nameless = landed_cases(pages).where("id is null").select(
        "fetch_id", "page_no", "position", F.lit("item without an id").alias("reason"), F.to_json("item").alias("body"))
    return broken.unionByName(nameless)
