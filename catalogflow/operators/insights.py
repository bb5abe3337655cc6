"""Catalog insights: who publishes most, which sectors and tags dominate, how fresh data is.

The analysis stage reads the catalog the way a CSV reader with default
missing-value handling would: a whole field equal to '' or a missing-value
token becomes null, so a blank organization or sector never ranks.  Ties at a
top-k cut go to the key, ascending by code point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.session import ensure_checkpoint_dir
from catalogflow.functions.dates import year_of
from catalogflow.functions.text import clean_tag_pieces, na_to_null, split_tags, strip_ws
from catalogflow.operators.ordering import top_k

TOP_ORGANIZATIONS = "top_organizations"
TOP_SECTORS = "top_sectors"
DATA_FRESHNESS = "data_freshness"
TOP_TAGS = "top_tags"

INSIGHT_LIMITS = {TOP_ORGANIZATIONS: 10, TOP_SECTORS: 10, TOP_TAGS: 20}


def analysis_view(catalog: DataFrame) -> DataFrame:
    """The catalog as the analysis reads it: NA-like id, organization, sector and tags become null."""
    return catalog.withColumns(
        {c: na_to_null(F.col(c)) for c in ("dataset_id", "organization", "sector", "tags")}
    )


def _distinct_ids(ids_unique: bool) -> Column:
    # A catalog holds each non-null id once, so counting ids equals counting
    # distinct ids there and saves the second shuffle of a distinct count.
    return F.count("dataset_id") if ids_unique else F.count_distinct("dataset_id")


def datasets_per(view: DataFrame, key: str, ids_unique: bool = False) -> DataFrame:
    """Distinct non-null dataset ids per non-null ``key`` (a group may count 0)."""
    return (
        view.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(_distinct_ids(ids_unique).alias("dataset_count"))
    )


def top_by_datasets(view: DataFrame, key: str, k: int = 10, ids_unique: bool = False) -> DataFrame:
    """The ``k`` values of ``key`` with the most distinct datasets: rank, key, dataset_count."""
    counts = datasets_per(view, key, ids_unique)
    return top_k(counts, k, "dataset_count", key).select("rank", key, "dataset_count")


def data_freshness(catalog: DataFrame) -> DataFrame:
    """Catalog rows per year last modified, ascending; null dates dropped."""
    return (
        catalog.select(year_of(F.col("metadata_modified")).alias("year_modified"))
        .where(F.col("year_modified").isNotNull())
        .groupBy("year_modified")
        .agg(F.count(F.lit(1)).alias("dataset_count"))
        .orderBy("year_modified")
    )


def tag_occurrences(view: DataFrame, tags: str = "tags") -> DataFrame:
    """One row per tag occurrence: split on '|', strip, drop empty; case and repeats kept."""
    return view.select(F.explode(clean_tag_pieces(F.col(tags))).alias("tag"))


def top_tags(view: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tags by occurrence: rank, tag, frequency."""
    counts = tag_occurrences(view).groupBy("tag").agg(F.count(F.lit(1)).alias("frequency"))
    return top_k(counts, k, "frequency", "tag").select("rank", "tag", "frequency")


def insight_counts(view: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """All four insight counts from one pass over the catalog.

    Each catalog row emits one weighted key per insight it feeds (its
    organization, its sector, its year, each tag occurrence) and a single
    aggregation counts them, so the catalog is read once and shuffled once,
    with map-side partial sums.  Requires one row per non-null dataset id.
    """
    has_id = F.when(F.col("dataset_id").isNotNull(), 1).otherwise(0)
    year = year_of(F.col("metadata_modified"))

    def entry(insight: str, label: Column, weight: Column, order: Column) -> Column:
        return F.struct(
            F.lit(insight).alias("insight"),
            label.cast("string").alias("label"),
            weight.cast("bigint").alias("w"),
            order.cast("bigint").alias("ord"),
        )

    none = F.lit(None).cast("bigint")
    tags = F.transform(
        clean_tag_pieces(F.col("tags")), lambda t: entry(TOP_TAGS, t, F.lit(1), none)
    )
    scalars = F.array(
        entry(TOP_ORGANIZATIONS, F.col("organization"), has_id, none),
        entry(TOP_SECTORS, F.col("sector"), has_id, none),
        entry(DATA_FRESHNESS, year, F.lit(1), year),
    )
    entry_type = "array<struct<insight:string,label:string,w:bigint,ord:bigint>>"
    entries = F.filter(
        F.concat(scalars, F.coalesce(tags, F.array().cast(entry_type))),
        lambda e: e["label"].isNotNull(),
    )
    keys = list(group_by or [])
    return (
        view.select(*keys, F.explode(entries).alias("e"))
        .select(*keys, "e.insight", "e.label", "e.w", "e.ord")
        .groupBy(*keys, "insight", "label")
        .agg(F.sum("w").alias("value"), F.max("ord").alias("ord"), F.count(F.lit(1)).alias("rows"))
    )


def analyze(view: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """The four insights in long form: [group keys,] insight, label, value, rank.

    top_organizations and top_sectors count distinct non-null ids (10 each),
    top_tags counts occurrences (20), data_freshness counts rows for every
    year.  Ranks go by value descending then label; freshness ranks by year.
    With ``group_by`` (for example one catalog per collection run) the
    insights are computed per group.
    """
    if group_by:
        return _analyze_grouped(view, list(group_by))
    ensure_checkpoint_dir(view.sparkSession)
    counts = insight_counts(view).checkpoint()  # so that the filters below never reach the catalog's scan
    parts = []
    for insight, k in INSIGHT_LIMITS.items():
        part = counts.where(F.col("insight") == insight)
        parts.append(top_k(part, k, "value", "label").select("insight", "label", "value", "rank"))
    by_year = Window.partitionBy("insight").orderBy("ord")
    parts.append(
        counts.where(F.col("insight") == DATA_FRESHNESS)
        .withColumn("rank", F.row_number().over(by_year))
        .select("insight", "label", "value", "rank")
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _analyze_grouped(view: DataFrame, keys: list[str]) -> DataFrame:
    ensure_checkpoint_dir(view.sparkSession)
    return ranked_insights(insight_counts(view, keys).checkpoint(), keys)


def ranked_insights(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The insights of each group of ``keys`` from its stored ``insight_counts``."""
    ranked = Window.partitionBy(*keys, "insight").orderBy(F.col("value").desc(), F.col("label").asc())
    by_year = Window.partitionBy(*keys, "insight").orderBy("ord")
    cols = [*keys, "insight", "label", "value", "rank"]
    parts = []
    for k in sorted(set(INSIGHT_LIMITS.values())):
        names = [n for n, lim in INSIGHT_LIMITS.items() if lim == k]
        # a literal rank limit lets Spark trim each map partition before the shuffle
        parts.append(
            counts.where(F.col("insight").isin(*names))
            .withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k)
            .select(*cols)
        )
    parts.append(
        counts.where(F.col("insight") == DATA_FRESHNESS)
        .withColumn("rank", F.row_number().over(by_year))
        .select(*cols)
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHART_NAMES = {
    TOP_ORGANIZATIONS: "top_organisations",
    TOP_SECTORS: "format_distribution",
    DATA_FRESHNESS: "data_freshness",
    TOP_TAGS: "top_tags",
}


def chart_series(insights: DataFrame) -> DataFrame:
    """Bars in drawing order: the top-k charts by value ascending (reverse rank), freshness by year."""
    mapping = F.create_map(*[F.lit(x) for kv in CHART_NAMES.items() for x in kv])
    n = F.count(F.lit(1)).over(Window.partitionBy("insight"))
    position = F.when(F.col("insight") == DATA_FRESHNESS, F.col("rank")).otherwise(
        n - F.col("rank") + 1
    )
    return insights.select(
        mapping[F.col("insight")].alias("chart"),
        position.cast("int").alias("position"),
        "label",
        "value",
    )


def catalog_preview(catalog: DataFrame, n: int = 10, order_by=("page_no", "pos")) -> DataFrame:
    """The first ``n`` catalog rows in collection order with id, title, organization, sector, date."""
    first = catalog.orderBy(*order_by).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*order_by)).cast("int").alias("position"),
        "dataset_id",
        "title",
        "organization",
        "sector",
        "metadata_modified",
    )


def organization_share(view: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Each organization's distinct datasets and their share of all catalog rows."""
    counts = datasets_per(view, "organization", ids_unique)
    total = view.agg(F.count(F.lit(1)).alias("_total"))
    # the total is a single row, so the cross join is a one-row broadcast
    return counts.crossJoin(F.broadcast(total)).select(
        "organization",
        "dataset_count",
        F.try_divide(F.col("dataset_count").cast("double"), F.col("_total")).alias("share"),
    )


def staleness_summary(catalog: DataFrame, recent_year: int = 2025, cutoff_year: int = 2022) -> DataFrame:
    """Rows modified in ``recent_year`` and before ``cutoff_year``, as counts and shares of all rows."""
    y = year_of(F.col("metadata_modified"))
    agg = catalog.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(y == recent_year).alias("recent"),
        F.count_if(y < cutoff_year).alias("stale"),
    )
    def share(c: str) -> Column:
        return F.when(F.col("total") > 0, F.col(c) / F.col("total"))

    return agg.select(
        "total", "recent", "stale", share("recent").alias("recent_share"), share("stale").alias("stale_share")
    )


def organization_freshness(view: DataFrame, cutoff_year: int = 2022) -> DataFrame:
    """Per organization: datasets, latest and earliest modification, stale and undated counts."""
    y = year_of(F.col("metadata_modified"))
    return (
        view.where(F.col("organization").isNotNull())
        .groupBy("organization")
        .agg(
            F.count(F.lit(1)).alias("datasets"),
            F.max("metadata_modified").alias("latest"),
            F.min("metadata_modified").alias("earliest"),
            F.count_if(y < cutoff_year).alias("stale"),
            F.count_if(F.col("metadata_modified").isNull()).alias("undated"),
        )
    )


QUALITY_CHECKS = [
    "null_id",
    "blank_title",
    "blank_organization",
    "blank_sector",
    "blank_description",
    "no_tags",
    "bad_created",
    "bad_modified",
    "modified_before_created",
    "future_modified",
]


def catalog_quality_report(catalog: DataFrame, future_after: str = "2026-12-31") -> DataFrame:
    """One row per data-quality check with the failing rows and their share, zeros listed."""
    def blank(c: str) -> Column:
        return na_to_null(F.col(c)).isNull()

    created, modified = F.col("metadata_created"), F.col("metadata_modified")
    conditions = {
        "null_id": F.col("dataset_id").isNull(),
        "blank_title": blank("title"),
        "blank_organization": blank("organization"),
        "blank_sector": blank("sector"),
        "blank_description": blank("description"),
        "no_tags": F.col("tags") == F.lit(""),
        "bad_created": created.isNull(),
        "bad_modified": modified.isNull(),
        "modified_before_created": modified < created,
        "future_modified": modified > F.lit(future_after).cast("date"),
    }
    agg = catalog.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.coalesce(conditions[c], F.lit(False))).alias(c) for c in QUALITY_CHECKS],
    )
    stacked = F.stack(
        F.lit(len(QUALITY_CHECKS)),
        *[x for c in QUALITY_CHECKS for x in (F.lit(c), F.col(c))],
    ).alias("check", "rows")
    return agg.select("_total", stacked).select(
        "check",
        "rows",
        F.when(F.col("_total") > 0, F.col("rows") / F.col("_total")).alias("share"),
    )


def explode_tags(table: DataFrame) -> DataFrame:
    """One row per tag piece: dataset_id, 1-based position among all pieces, stripped tag.

    Empty pieces are dropped but still counted in positions; '' and null give no rows.
    """
    pieces = table.select(
        "dataset_id", F.posexplode(split_tags(F.col("tags"))).alias("_pos", "_piece")
    )
    return pieces.select(
        "dataset_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        strip_ws(F.col("_piece")).alias("tag"),
    ).where(F.col("tag") != F.lit(""))


def year_modified(table: DataFrame) -> DataFrame:
    """dataset_id and the calendar year of its metadata_modified."""
    return table.select("dataset_id", year_of(F.col("metadata_modified")).alias("year_modified"))
