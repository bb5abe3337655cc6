"""Collection responses: pick the response used for each page and unwrap its records.

A collection run requests pages by offset, retrying a failed request up to
five times, and may be stopped and restarted later.  ``crawl_responses`` keeps
every attempt.  For each (run, page) the *used* response is the latest-fetched
attempt (ties: higher attempt number) with HTTP 200 whose body parses as a JSON
object; truncated, HTML or other non-object 200 bodies count as failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.functions.fields import as_array

PAGE_KEYS = ["crawl_id", "page_no"]


def parsed_object(body: Column) -> Column:
    """The body parsed to a variant when it is a JSON object, else null.

    The cheap first-character test keeps the parser from building variants for
    arrays and scalars; a valid JSON text starting with '{' is an object.
    """
    looks_object = F.coalesce(body.rlike(r"^[ \t\r\n]*\{"), F.lit(False))
    return F.when(looks_object, F.try_parse_json(body))


def usable_attempts(responses: DataFrame) -> DataFrame:
    """Every response row with ``doc`` (the parsed body) and ``usable``.

    An object that repeats a key is valid and the key's last value counts.  The
    session setting for that stays on, since plans read it when they run.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.when(F.col("http_status") == 200, parsed_object(F.col("body")))
    return responses.withColumn("doc", doc).withColumn("usable", F.col("doc").isNotNull())


def resolve_pages(
    responses: DataFrame, keep_doc: bool = True, keep_body: bool = True
) -> DataFrame:
    """One row per requested (crawl_id, page_no) with the used response.

    Columns: crawl_id, page_no, request_offset, succeeded, attempt, fetched_at,
    attempts (every row of the page, all series of a restarted run), ``body``
    when ``keep_body`` and ``doc`` (the parsed body) when ``keep_doc``.  The choice is one hash-keyed
    aggregation whose partial step keeps a single candidate per page and map
    task, so only one body per page and task crosses the shuffle; pages are
    small keys, so no page can skew it.
    """
    attempts = usable_attempts(responses)
    chosen_fields = [F.col("attempt"), F.col("fetched_at")]
    if keep_body:
        chosen_fields.append(F.col("body"))
    if keep_doc:
        chosen_fields.append(F.col("doc"))
    ordering = F.when(F.col("usable"), F.struct(F.col("fetched_at"), F.col("attempt")))
    resolved = attempts.groupBy(*PAGE_KEYS).agg(
        F.min("request_offset").alias("request_offset"),
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct(*chosen_fields), ordering).alias("_used"),
        F.max(F.col("usable").cast("int")).alias("_ok"),
    )
    cols = [
        *PAGE_KEYS,
        "request_offset",
        (F.col("_ok") == 1).alias("succeeded"),
        F.col("_used.attempt").alias("attempt"),
        F.col("_used.fetched_at").alias("fetched_at"),
        "attempts",
    ]
    if keep_body:
        cols.append(F.col("_used.body").alias("body"))
    if keep_doc:
        cols.append(F.col("_used.doc").alias("doc"))
    out = resolved.select(*cols)
    # a page without a usable attempt has no used response at all
    nulls = ["attempt", "fetched_at"] + (["body"] if keep_body else [])
    nulls += ["doc"] if keep_doc else []
    for c in nulls:
        out = out.withColumn(c, F.when(F.col("succeeded"), F.col(c)))
    return out


def page_rows(doc: Column) -> Column:
    """``data.rows`` of a parsed body as ``array<variant>``; null unless it is a list."""
    return as_array(F.try_variant_get(doc, "$.data.rows", "variant"))


def envelope_rows(used: DataFrame) -> DataFrame:
    """One row per element of ``data.rows`` of each used response, with its 0-based position.

    Elements that are not objects are kept; a missing ``data`` or ``rows``, a
    null, empty or non-list ``rows`` gives no rows.  Output: crawl_id, page_no,
    pos, rec (variant).
    """
    return used.where(F.col("succeeded")).select(
        *PAGE_KEYS, F.posexplode(page_rows(F.col("doc"))).alias("pos", "rec")
    ).withColumn("pos", F.col("pos").cast("int"))
