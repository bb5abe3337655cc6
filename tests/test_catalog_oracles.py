"""Catalog queries against their reference SQL, run by DuckDB on the same tables."""

import pytest

from catalogflow.plans import catalog as C
from catalogflow.plans import catalog_sql as S
from compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (C.consolidate_catalog, S.CONSOLIDATED_CATALOG),
    (C.top_organizations, S.TOP_ORGANIZATIONS_BY_DATASETS),
    (C.top_sectors, S.TOP_SECTORS_BY_DATASETS),
    (C.data_freshness, S.ROWS_PER_YEAR_MODIFIED),
    (C.top_tags, S.TOP_TAGS_BY_OCCURRENCE),
    (C.analyze_catalog, S.FOUR_INSIGHTS),
    (C.run_counts, S.CONSOLIDATION_COUNTS),
    (C.organization_share, S.ORGANIZATION_DATASET_SHARE),
    (C.staleness_summary, S.RECENT_AND_STALE_COUNTS),
    (C.organization_freshness, S.ORGANIZATION_FRESHNESS),
    (C.catalog_preview, S.FIRST_TEN_CATALOG_ROWS),
    (C.jurisdiction_filter, S.MATCHING_RECORDS),
    (C.flatten_record, S.RAW_FLAT_RECORDS),
    (C.strip_strings, S.STRIPPED_FLAT_RECORDS),
    (C.fill_missing, S.FILLED_FLAT_RECORDS),
    (C.build_source_url, S.SOURCE_URLS),
    (C.join_tags, S.JOINED_TAGS),
    (C.parse_timestamps, S.RECORD_DAYS),
    (C.dedup_keep_first, S.FIRST_RECORD_PER_ID),
    (C.top_k, S.TOP_ORGANIZATIONS_ALL_RECORDS),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf, duck_sf, query, sql):
    assert_same_rows(spark_rows(query(spark, sf)), duck_rows(duck_sf, sql))
