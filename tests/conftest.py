import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from compare import tables_dir

CATALOG_TABLES = ["crawl_responses", "landed_records", "catalog_snapshot", "dataset_resources"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="catalogflow-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("catalogflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoint)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def duck_sf():
    """A DuckDB connection with the catalog tables of sf0.01 as views."""
    import duckdb

    con = duckdb.connect()
    for name in CATALOG_TABLES:
        path = os.path.join(tables_dir("sf0.01"), f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()
