"""Reference SQL (DuckDB dialect) for the jobs over snapshot, resources and landed records."""

from catalogflow.plans.catalog_sql import (
    CATALOG_CTES,
    DISTINCT_LANDED,
    JURISDICTION_LITERAL as J,
    WS_LITERAL as WS,
    na_null,
)

_FORMAT = (
    f"CASE WHEN coalesce(upper(CASE WHEN contains(trim(format, {WS}), '/') "
    f"THEN regexp_extract(trim(format, {WS}), '[^/]*$') ELSE trim(format, {WS}) END), '') = '' "
    f"THEN 'UNKNOWN' ELSE upper(CASE WHEN contains(trim(format, {WS}), '/') "
    f"THEN regexp_extract(trim(format, {WS}), '[^/]*$') ELSE trim(format, {WS}) END) END"
)

_PIECES = f"list_filter(list_transform(string_split(tags, '|'), lambda t: trim(t, {WS})), lambda t: t <> '')"

CHANGES_AGAINST_SNAPSHOT = f"""WITH {CATALOG_CTES},
n AS (SELECT * FROM catalog WHERE dataset_id IS NOT NULL),
j AS (
  SELECT o.dataset_id AS o_id, n.dataset_id AS n_id,
    list_filter([
      CASE WHEN o.title IS DISTINCT FROM n.title THEN 'title' END,
      CASE WHEN o.organization IS DISTINCT FROM n.organization THEN 'organization' END,
      CASE WHEN o.sector IS DISTINCT FROM n.sector THEN 'sector' END,
      CASE WHEN o.tags IS DISTINCT FROM n.tags THEN 'tags' END,
      CASE WHEN o.metadata_created IS DISTINCT FROM n.metadata_created THEN 'metadata_created' END,
      CASE WHEN o.metadata_modified IS DISTINCT FROM n.metadata_modified THEN 'metadata_modified' END,
      CASE WHEN o.description IS DISTINCT FROM n.description THEN 'description' END,
      CASE WHEN o.source_url IS DISTINCT FROM n.source_url THEN 'source_url' END
    ], lambda x: x IS NOT NULL) AS diffs,
    CAST(n.metadata_modified - o.metadata_modified AS INTEGER) AS days_newer
  FROM catalog_snapshot o FULL OUTER JOIN n ON o.dataset_id = n.dataset_id
)
SELECT coalesce(n_id, o_id) AS dataset_id,
  CASE WHEN o_id IS NULL THEN 'added' WHEN n_id IS NULL THEN 'removed'
       WHEN len(diffs) > 0 THEN 'modified' ELSE 'unchanged' END AS change,
  CASE WHEN o_id IS NOT NULL AND n_id IS NOT NULL THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed_columns,
  days_newer
FROM j"""

SNAPSHOT_LAG_BY_ORGANIZATION = f"""WITH {CATALOG_CTES}
SELECT n.organization, CAST(count(*) AS BIGINT) AS matched,
  CAST(count(*) FILTER (WHERE o.metadata_modified < n.metadata_modified) AS BIGINT) AS behind,
  CAST(max(n.metadata_modified - o.metadata_modified)
       FILTER (WHERE o.metadata_modified < n.metadata_modified) AS INTEGER) AS max_lag_days
FROM catalog n JOIN catalog_snapshot o ON n.dataset_id = o.dataset_id
GROUP BY n.organization"""

LATEST_VERSION_CATALOG = f"""WITH {CATALOG_CTES}
SELECT dataset_id, title, organization, sector, tags, formats, num_resources,
       metadata_created, metadata_modified, description, source_url
FROM flat
QUALIFY row_number() OVER (PARTITION BY dataset_id
                           ORDER BY metadata_modified DESC NULLS LAST, page_no, pos) = 1"""

DATASETS_PER_FORMAT = f"""SELECT {_FORMAT} AS format,
  CAST(count(DISTINCT trim(dataset_id, {WS})) AS BIGINT) AS datasets, CAST(count(*) AS BIGINT) AS resources
FROM dataset_resources GROUP BY 1"""

CATALOG_WITH_RESOURCES = f"""WITH {CATALOG_CTES},
r AS (
  SELECT trim(dataset_id, {WS}) AS k, count(*) AS n,
         list_sort(list_distinct(list({_FORMAT}) FILTER (WHERE {_FORMAT} <> 'UNKNOWN'))) AS fs
  FROM dataset_resources GROUP BY 1
)
SELECT c.dataset_id, c.title, c.organization, c.sector, c.tags,
  CASE WHEN len(r.fs) > 0 THEN array_to_string(r.fs, '|') END AS formats,
  CASE WHEN c.dataset_id IS NOT NULL THEN CAST(coalesce(r.n, 0) AS BIGINT) END AS num_resources,
  c.metadata_created, c.metadata_modified, c.description, c.source_url
FROM catalog c LEFT JOIN r ON c.dataset_id = r.k"""

ORPHANED_RESOURCES = f"""WITH known AS (
  SELECT trim(dataset_id, {WS}) AS k FROM catalog_snapshot
  UNION SELECT trim(uuid[1], {WS}) FROM landed_records
)
SELECT resource_id, dataset_id, format, resource_url FROM dataset_resources
WHERE trim(dataset_id, {WS}) NOT IN (SELECT k FROM known WHERE k IS NOT NULL)"""

RESOURCE_BYTES_BY_ORGANIZATION = f"""SELECT s.organization, CAST(count(*) AS BIGINT) AS resources,
  CAST(coalesce(sum(r.size_bytes) FILTER (WHERE r.size_bytes >= 0), 0) AS BIGINT) AS total_bytes,
  CAST(count(*) FILTER (WHERE r.size_bytes IS NULL OR r.size_bytes < 0) AS BIGINT) AS unknown_size
FROM dataset_resources r JOIN catalog_snapshot s ON trim(r.dataset_id, {WS}) = s.dataset_id
GROUP BY s.organization"""

MONTHLY_RESOURCES_BY_FORMAT = f"""WITH m AS (
  SELECT {_FORMAT} AS format,
    CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
    count(*) AS added,
    coalesce(sum(size_bytes) FILTER (WHERE size_bytes >= 0), 0) AS bytes
  FROM dataset_resources GROUP BY 1, 2
)
SELECT format, month, CAST(added AS BIGINT) AS added,
  CAST(sum(added) OVER (PARTITION BY format ORDER BY month) AS BIGINT) AS cumulative,
  CAST(bytes AS BIGINT) AS bytes
FROM m"""

SNAPSHOT_YEARS = """SELECT dataset_id, CAST(year(metadata_modified) AS INTEGER) AS year_modified
FROM catalog_snapshot"""

SNAPSHOT_TAG_PIECES = f"""WITH p AS (
  SELECT dataset_id, unnest(string_split(tags, '|')) AS piece,
         generate_subscripts(string_split(tags, '|'), 1) AS position
  FROM catalog_snapshot WHERE tags IS NOT NULL
)
SELECT dataset_id, CAST(position AS INTEGER) AS position, trim(piece, {WS}) AS tag
FROM p WHERE trim(piece, {WS}) <> ''"""

ORGANIZATION_SECTOR_ROLLUP = """SELECT CASE grouping(organization, sector) WHEN 0 THEN 'org_sector' WHEN 1 THEN 'org'
         WHEN 2 THEN 'sector' ELSE 'all' END AS level,
       organization, sector, CAST(count(*) AS BIGINT) AS datasets
FROM catalog_snapshot GROUP BY CUBE (organization, sector)"""

MONTHLY_CREATED_BY_SECTOR = """WITH m AS (
  SELECT sector, CAST(date_trunc('month', metadata_created) AS DATE) AS month, count(*) AS created
  FROM catalog_snapshot WHERE metadata_created IS NOT NULL GROUP BY 1, 2
)
SELECT sector, month, CAST(created AS BIGINT) AS created,
  CAST(sum(created) OVER (PARTITION BY sector ORDER BY month) AS BIGINT) AS cumulative
FROM m"""

TAG_PAIRS = f"""WITH s AS (
  SELECT dataset_id, list_distinct({_PIECES}) AS t FROM catalog_snapshot
),
e AS (SELECT dataset_id, unnest(t) AS tag FROM s)
SELECT a.tag AS tag_a, b.tag AS tag_b, CAST(count(*) AS BIGINT) AS datasets
FROM e a JOIN e b ON a.dataset_id = b.dataset_id AND a.tag < b.tag
GROUP BY 1, 2 HAVING count(*) >= 2"""

TAG_USE_BY_YEAR = f"""WITH d AS (
  SELECT dataset_id, year(metadata_modified) AS y, tags FROM catalog_snapshot
  WHERE metadata_modified IS NOT NULL
),
per_year AS (SELECT y, count(*) AS n FROM d GROUP BY y),
u AS (SELECT dataset_id, y, unnest({_PIECES}) AS tag FROM d)
SELECT tag, CAST(u.y AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS uses,
  CAST(count(DISTINCT dataset_id) AS BIGINT) AS datasets,
  count(DISTINCT dataset_id) / any_value(per_year.n) AS share_of_year
FROM u JOIN per_year ON u.y = per_year.y GROUP BY tag, u.y"""

SECTOR_TAG_LIFT = f"""WITH r AS (
  SELECT trim(sector, {WS}) AS sector, tags FROM catalog_snapshot WHERE trim(sector, {WS}) <> ''
),
p AS (SELECT sector, unnest(list_distinct({_PIECES})) AS tag FROM r),
st AS (SELECT sector, tag, count(*) AS datasets FROM p GROUP BY 1, 2),
t AS (SELECT tag, sum(datasets) AS tag_datasets FROM st GROUP BY 1),
s AS (SELECT sector, count(*) AS sector_datasets FROM r GROUP BY 1),
n AS (SELECT sum(sector_datasets) AS total FROM s),
l AS (
  SELECT st.sector, st.tag, st.datasets, s.sector_datasets, t.tag_datasets,
    CAST(st.datasets AS DOUBLE) * n.total / (CAST(s.sector_datasets AS DOUBLE) * t.tag_datasets) AS lift
  FROM st JOIN t USING (tag) JOIN s USING (sector), n WHERE st.datasets >= 3
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sector ORDER BY lift DESC, datasets DESC, tag) AS rank FROM l
)
SELECT sector, tag, CAST(datasets AS BIGINT) AS datasets, CAST(sector_datasets AS BIGINT) AS sector_datasets,
  CAST(tag_datasets AS BIGINT) AS tag_datasets, lift, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 5"""

SIMILAR_TITLE_PAIRS = """WITH w AS (
  SELECT dataset_id,
    list_distinct(list_filter(regexp_split_to_array(lower(title), '[^\\p{L}\\p{N}]+'), lambda x: x <> '')) AS s
  FROM catalog_snapshot
),
ne AS (SELECT * FROM w WHERE len(s) > 0)
SELECT a.dataset_id AS id_a, b.dataset_id AS id_b,
  len(list_intersect(a.s, b.s)) / len(list_distinct(list_concat(a.s, b.s))) AS similarity
FROM ne a JOIN ne b ON a.dataset_id < b.dataset_id
WHERE len(list_intersect(a.s, b.s)) / len(list_distinct(list_concat(a.s, b.s))) >= 0.8"""

SNAPSHOT_AS_READ_FROM_CSV = f"""SELECT {na_null("dataset_id")} AS dataset_id, {na_null("title")} AS title,
  {na_null("organization")} AS organization, {na_null("sector")} AS sector, {na_null("tags")} AS tags,
  {na_null("formats")} AS formats, num_resources, metadata_created, metadata_modified,
  {na_null("description")} AS description, {na_null("source_url")} AS source_url
FROM catalog_snapshot"""

RECORDS_AND_MATCHES_PER_PAGE = f"""SELECT page_no, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE coalesce(list_contains(field_asset_jurisdiction_name, {J}), false)) AS BIGINT)
    AS matched
FROM {DISTINCT_LANDED} GROUP BY page_no"""

DATASETS_PER_JURISDICTION = f"""WITH e AS (
  SELECT page_no, pos, trim(uuid[1], {WS}) AS dataset_id, unnest(field_asset_jurisdiction_name) AS j
  FROM {DISTINCT_LANDED}
)
SELECT j AS jurisdiction, CAST(count(DISTINCT dataset_id) AS BIGINT) AS datasets,
  CAST(count(DISTINCT (page_no, pos)) AS BIGINT) AS records, min(page_no) AS first_page
FROM e WHERE j IS NOT NULL AND j <> '' GROUP BY j"""

REPEATED_DATASET_IDS = f"""WITH d AS (
  SELECT page_no, pos, uuid[1] AS raw, trim(uuid[1], {WS}) AS dataset_id, changed[1] AS changed
  FROM {DISTINCT_LANDED}
),
g AS (
  SELECT dataset_id, count(*) AS occurrences, count(DISTINCT raw) AS raw_variants,
    count(DISTINCT changed) AS changed_values, min(page_no) AS first_page, max(page_no) AS last_page,
    arg_min_null(changed, (page_no, pos)) AS kept, max(changed) AS newest
  FROM d WHERE dataset_id IS NOT NULL GROUP BY dataset_id
)
SELECT dataset_id, CAST(occurrences AS BIGINT) AS occurrences, CAST(raw_variants AS BIGINT) AS raw_variants,
  CAST(changed_values AS BIGINT) AS changed_values, first_page, last_page,
  CASE WHEN newest IS NULL THEN true ELSE coalesce(kept >= newest, false) END AS kept_is_newest
FROM g WHERE occurrences >= 2"""

MULTI_STATE_RECORDS = f"""SELECT page_no, pos,
  list_filter(field_asset_jurisdiction_name[2:], lambda e: e IS DISTINCT FROM {J}) AS others
FROM {DISTINCT_LANDED}
WHERE coalesce(list_contains(field_asset_jurisdiction_name, {J}), false)
  AND len(field_asset_jurisdiction_name) >= 3"""

LANDED_SCAN_ORDER = f"""SELECT CAST(regexp_extract(source_file, 'page_(\\d+)\\.json', 1) AS INTEGER) AS page_no, pos,
  CAST(row_number() OVER (ORDER BY page_no, pos) AS BIGINT) AS seq, source_file, uuid[1] AS dataset_raw
FROM {DISTINCT_LANDED}"""
