"""Jobs over snapshot, resources and landed records against their reference SQL."""

import pytest

from catalogflow.plans import stored as P
from catalogflow.plans import stored_sql as S
from compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (P.catalog_change_report, S.CHANGES_AGAINST_SNAPSHOT),
    (P.snapshot_staleness, S.SNAPSHOT_LAG_BY_ORGANIZATION),
    (P.latest_version_catalog, S.LATEST_VERSION_CATALOG),
    (P.format_distribution, S.DATASETS_PER_FORMAT),
    (P.catalog_enrich_resources, S.CATALOG_WITH_RESOURCES),
    (P.orphan_resources, S.ORPHANED_RESOURCES),
    (P.resource_size_by_organization, S.RESOURCE_BYTES_BY_ORGANIZATION),
    (P.resource_growth, S.MONTHLY_RESOURCES_BY_FORMAT),
    (P.year_modified, S.SNAPSHOT_YEARS),
    (P.explode_tags, S.SNAPSHOT_TAG_PIECES),
    (P.catalog_rollup, S.ORGANIZATION_SECTOR_ROLLUP),
    (P.monthly_publication_trend, S.MONTHLY_CREATED_BY_SECTOR),
    (P.tag_cooccurrence, S.TAG_PAIRS),
    (P.tag_trend_by_year, S.TAG_USE_BY_YEAR),
    (P.title_near_duplicates, S.SIMILAR_TITLE_PAIRS),
    (P.sector_tag_lift, S.SECTOR_TAG_LIFT),
    (P.catalog_csv_scan, S.SNAPSHOT_AS_READ_FROM_CSV),
    (P.page_match_counts, S.RECORDS_AND_MATCHES_PER_PAGE),
    (P.jurisdiction_breakdown, S.DATASETS_PER_JURISDICTION),
    (P.duplicate_id_report, S.REPEATED_DATASET_IDS),
    (P.multi_state_datasets, S.MULTI_STATE_RECORDS),
    (P.raw_page_scan, S.LANDED_SCAN_ORDER),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf, duck_sf, query, sql):
    assert_same_rows(spark_rows(query(spark, sf)), duck_rows(duck_sf, sql))
