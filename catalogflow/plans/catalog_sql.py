"""Reference SQL (DuckDB dialect) for the catalog queries, used to test them.

Each constant is one self-contained statement over the catalog tables
registered as views under their own names.  The statements restate each
query's rules in plain SQL, independently of the DataFrame code.
"""

from catalogflow.constants import DEFAULT_BASE_URL, DEFAULT_JURISDICTION, NA_TOKENS, WHITESPACE

_WS = "'" + WHITESPACE + "'"
_NA = "(" + ", ".join("'" + t + "'" for t in NA_TOKENS) + ")"
_J = "'" + DEFAULT_JURISDICTION + "'"
_BASE = "'" + DEFAULT_BASE_URL + "'"


def _day(expr: str) -> str:
    return (
        f"CASE WHEN ({expr}) BETWEEN -9223372036.854775807 AND 9223372036.854775807 "
        f"THEN DATE '1970-01-01' + CAST(floor(({expr}) / 86400.0) AS INTEGER) END"
    )


def _na(col: str) -> str:
    return f"CASE WHEN {col} IN {_NA} THEN NULL ELSE {col} END"


_JOINED_TAGS = (
    "CASE WHEN len(keywords) > 0 THEN array_to_string("
    f"list_transform(keywords, lambda x: coalesce(trim(x, {_WS}), 'None')), '|') END"
)

_DISTINCT_LANDED = "(SELECT DISTINCT ON (page_no, pos) * FROM landed_records)"

_CATALOG_CTES = f"""
flat AS (
  SELECT page_no, pos,
    trim(uuid[1], {_WS}) AS dataset_id,
    coalesce(trim(title[1], {_WS}), '') AS title,
    coalesce(trim(field_ministry_department_name[1], {_WS}), '') AS organization,
    coalesce(trim(field_sector_name[1], {_WS}), '') AS sector,
    coalesce(trim({_JOINED_TAGS}, {_WS}), '') AS tags,
    CAST(NULL AS VARCHAR) AS formats,
    CAST(NULL AS BIGINT) AS num_resources,
    {_day("created[1]")} AS metadata_created,
    {_day("changed[1]")} AS metadata_modified,
    coalesce(trim(body_value[1], {_WS}), '') AS description,
    coalesce(trim({_BASE} || nullif(node_alias[1], ''), {_WS}), '') AS source_url
  FROM landed_records
  WHERE coalesce(list_contains(field_asset_jurisdiction_name, {_J}), false)
),
ordered_catalog AS (
  SELECT * FROM flat
  QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY page_no, pos) = 1
),
catalog AS (
  SELECT dataset_id, title, organization, sector, tags, formats, num_resources,
         metadata_created, metadata_modified, description, source_url
  FROM ordered_catalog
),
view AS (
  SELECT {_na("dataset_id")} AS dataset_id, {_na("organization")} AS organization,
         {_na("sector")} AS sector, {_na("tags")} AS tags, metadata_modified
  FROM catalog
),
tag_rows AS (
  SELECT unnest(list_filter(list_transform(string_split(tags, '|'), lambda t: trim(t, {_WS})),
                            lambda t: t <> '')) AS tag
  FROM view
)"""

CONSOLIDATED_CATALOG = f"WITH {_CATALOG_CTES}\nSELECT * FROM catalog"

TOP_ORGANIZATIONS_BY_DATASETS = f"""WITH {_CATALOG_CTES},
counts AS (
  SELECT organization, count(DISTINCT dataset_id) AS dataset_count
  FROM view WHERE organization IS NOT NULL GROUP BY organization
)
SELECT CAST(row_number() OVER (ORDER BY dataset_count DESC, organization) AS INTEGER) AS rank,
       organization, CAST(dataset_count AS BIGINT) AS dataset_count
FROM counts ORDER BY dataset_count DESC, organization LIMIT 10"""

TOP_SECTORS_BY_DATASETS = f"""WITH {_CATALOG_CTES},
counts AS (
  SELECT sector, count(DISTINCT dataset_id) AS dataset_count
  FROM view WHERE sector IS NOT NULL GROUP BY sector
)
SELECT CAST(row_number() OVER (ORDER BY dataset_count DESC, sector) AS INTEGER) AS rank,
       sector, CAST(dataset_count AS BIGINT) AS dataset_count
FROM counts ORDER BY dataset_count DESC, sector LIMIT 10"""

ROWS_PER_YEAR_MODIFIED = f"""WITH {_CATALOG_CTES}
SELECT CAST(year(metadata_modified) AS INTEGER) AS year_modified,
       CAST(count(*) AS BIGINT) AS dataset_count
FROM catalog WHERE metadata_modified IS NOT NULL GROUP BY 1 ORDER BY 1"""

TOP_TAGS_BY_OCCURRENCE = f"""WITH {_CATALOG_CTES},
counts AS (SELECT tag, count(*) AS frequency FROM tag_rows GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, tag) AS INTEGER) AS rank,
       tag, CAST(frequency AS BIGINT) AS frequency
FROM counts ORDER BY frequency DESC, tag LIMIT 20"""

FOUR_INSIGHTS = f"""WITH {_CATALOG_CTES},
orgs AS (
  SELECT organization AS label, count(DISTINCT dataset_id) AS value
  FROM view WHERE organization IS NOT NULL GROUP BY 1
),
sectors AS (
  SELECT sector AS label, count(DISTINCT dataset_id) AS value
  FROM view WHERE sector IS NOT NULL GROUP BY 1
),
years AS (
  SELECT year(metadata_modified) AS y, count(*) AS value
  FROM view WHERE metadata_modified IS NOT NULL GROUP BY 1
),
tags AS (SELECT tag AS label, count(*) AS value FROM tag_rows GROUP BY 1),
ranked AS (
  SELECT 'top_organizations' AS insight, label, value,
         row_number() OVER (ORDER BY value DESC, label) AS rank FROM orgs
  UNION ALL
  SELECT 'top_sectors', label, value, row_number() OVER (ORDER BY value DESC, label) FROM sectors
  UNION ALL
  SELECT 'top_tags', label, value, row_number() OVER (ORDER BY value DESC, label) FROM tags
  UNION ALL
  SELECT 'data_freshness', CAST(y AS VARCHAR), value, row_number() OVER (ORDER BY y) FROM years
)
SELECT insight, label, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked
WHERE insight = 'data_freshness'
   OR (insight = 'top_tags' AND rank <= 20)
   OR (insight IN ('top_organizations', 'top_sectors') AND rank <= 10)"""

CONSOLIDATION_COUNTS = f"""WITH {_CATALOG_CTES},
loaded AS (SELECT count(*) AS n FROM (SELECT DISTINCT page_no, pos FROM flat)),
saved AS (SELECT count(*) AS n FROM catalog)
SELECT CAST(loaded.n AS BIGINT) AS loaded, CAST(loaded.n - saved.n AS BIGINT) AS removed,
       CAST(saved.n AS BIGINT) AS saved
FROM loaded, saved"""

ORGANIZATION_DATASET_SHARE = f"""WITH {_CATALOG_CTES},
total AS (SELECT count(*) AS n FROM view)
SELECT organization, CAST(count(DISTINCT dataset_id) AS BIGINT) AS dataset_count,
       count(DISTINCT dataset_id) / any_value(total.n) AS share
FROM view, total WHERE organization IS NOT NULL GROUP BY organization"""

RECENT_AND_STALE_COUNTS = f"""WITH {_CATALOG_CTES}
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE year(metadata_modified) = 2025) AS BIGINT) AS recent,
       CAST(count(*) FILTER (WHERE year(metadata_modified) < 2022) AS BIGINT) AS stale,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE year(metadata_modified) = 2025) / count(*) END
         AS recent_share,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE year(metadata_modified) < 2022) / count(*) END
         AS stale_share
FROM catalog"""

ORGANIZATION_FRESHNESS = f"""WITH {_CATALOG_CTES}
SELECT {_na("organization")} AS organization, CAST(count(*) AS BIGINT) AS datasets,
       max(metadata_modified) AS latest, min(metadata_modified) AS earliest,
       CAST(count(*) FILTER (WHERE year(metadata_modified) < 2022) AS BIGINT) AS stale,
       CAST(count(*) FILTER (WHERE metadata_modified IS NULL) AS BIGINT) AS undated
FROM catalog WHERE {_na("organization")} IS NOT NULL GROUP BY 1"""

FIRST_TEN_CATALOG_ROWS = f"""WITH {_CATALOG_CTES}
SELECT CAST(row_number() OVER (ORDER BY page_no, pos) AS INTEGER) AS position,
       dataset_id, title, organization, sector, metadata_modified
FROM ordered_catalog ORDER BY page_no, pos LIMIT 10"""

MATCHING_RECORDS = f"""SELECT page_no, pos, uuid[1] AS dataset_raw
FROM {_DISTINCT_LANDED}
WHERE coalesce(list_contains(field_asset_jurisdiction_name, {_J}), false)"""

RAW_FLAT_RECORDS = f"""SELECT page_no, pos, uuid[1] AS dataset_id, title[1] AS title,
  field_ministry_department_name[1] AS organization, field_sector_name[1] AS sector,
  {_JOINED_TAGS} AS tags, CAST(NULL AS VARCHAR) AS formats, CAST(NULL AS BIGINT) AS num_resources,
  created[1] AS created, changed[1] AS modified, body_value[1] AS description,
  {_BASE} || nullif(node_alias[1], '') AS source_url
FROM {_DISTINCT_LANDED}"""

STRIPPED_FLAT_RECORDS = f"""SELECT page_no, pos, trim(uuid[1], {_WS}) AS dataset_id,
  trim(title[1], {_WS}) AS title, trim(field_ministry_department_name[1], {_WS}) AS organization,
  trim(field_sector_name[1], {_WS}) AS sector, trim({_JOINED_TAGS}, {_WS}) AS tags,
  trim(body_value[1], {_WS}) AS description,
  trim({_BASE} || nullif(node_alias[1], ''), {_WS}) AS source_url
FROM {_DISTINCT_LANDED}"""

FILLED_FLAT_RECORDS = f"""SELECT page_no, pos, trim(uuid[1], {_WS}) AS dataset_id,
  coalesce(trim(title[1], {_WS}), '') AS title,
  coalesce(trim(field_ministry_department_name[1], {_WS}), '') AS organization,
  coalesce(trim(field_sector_name[1], {_WS}), '') AS sector,
  coalesce(trim({_JOINED_TAGS}, {_WS}), '') AS tags,
  coalesce(trim(body_value[1], {_WS}), '') AS description,
  coalesce(trim({_BASE} || nullif(node_alias[1], ''), {_WS}), '') AS source_url
FROM {_DISTINCT_LANDED}"""

SOURCE_URLS = f"""SELECT page_no, pos, {_BASE} || nullif(node_alias[1], '') AS source_url
FROM {_DISTINCT_LANDED}"""

JOINED_TAGS = f"SELECT page_no, pos, {_JOINED_TAGS} AS tags FROM {_DISTINCT_LANDED}"

RECORD_DAYS = f"""SELECT page_no, pos, {_day("created[1]")} AS metadata_created,
  {_day("changed[1]")} AS metadata_modified FROM {_DISTINCT_LANDED}"""

FIRST_RECORD_PER_ID = f"""WITH d AS (
  SELECT page_no, pos, trim(uuid[1], {_WS}) AS dataset_id FROM {_DISTINCT_LANDED}
)
SELECT dataset_id, arg_min(page_no, (page_no, pos)) AS page_no, arg_min(pos, (page_no, pos)) AS pos,
       CAST(count(*) AS BIGINT) AS occurrences
FROM d GROUP BY dataset_id"""

TOP_ORGANIZATIONS_ALL_RECORDS = f"""WITH d AS (
  SELECT {_na(f"trim(field_ministry_department_name[1], {_WS})")} AS organization,
         {_na(f"trim(uuid[1], {_WS})")} AS dataset_id
  FROM landed_records
),
counts AS (
  SELECT organization, count(DISTINCT dataset_id) AS dataset_count
  FROM d WHERE organization IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY dataset_count DESC, organization) AS INTEGER) AS rank,
       organization, CAST(dataset_count AS BIGINT) AS dataset_count
FROM counts ORDER BY dataset_count DESC, organization LIMIT 10"""

COVERAGE_GAPS = f"""WITH r AS (
  SELECT {_na(f"trim(uuid[1], {_WS})")} AS id,
         {_na(f"trim(field_ministry_department_name[1], {_WS})")} AS organization,
         {_na(f"trim(field_sector_name[1], {_WS})")} AS sector,
         coalesce(list_contains(field_asset_jurisdiction_name, {_J}), false) AS hit
  FROM landed_records
),
d AS (SELECT id, bool_or(hit) AS here FROM r WHERE id IS NOT NULL GROUP BY id),
n AS (
  SELECT DISTINCT 'organization' AS kind, organization AS name, id FROM r
  UNION ALL SELECT DISTINCT 'sector', sector, id FROM r
),
t AS (SELECT nullif(count(*) FILTER (here), 0) AS h, nullif(count(*) FILTER (NOT here), 0) AS e FROM d),
c AS (
  SELECT kind, name, count(*) FILTER (here) AS here, count(*) FILTER (NOT here) AS elsewhere
  FROM n JOIN d USING (id) WHERE name IS NOT NULL GROUP BY ALL
)
SELECT kind, name, here, elsewhere, here / h AS here_share, elsewhere / e AS elsewhere_share,
       elsewhere / e - here / h AS gap
FROM c, t"""

# Building blocks shared with the reference SQL of other jobs.
CATALOG_CTES = _CATALOG_CTES
WS_LITERAL = _WS
DISTINCT_LANDED = _DISTINCT_LANDED
JURISDICTION_LITERAL = _J
na_null = _na
epoch_day = _day
