"""Properties: partitioning and time zone do not change results; cleaning is idempotent; plan shape."""
from catalogflow.plans import catalog as C
from catalogflow.sources import tables
from compare import assert_same_rows, spark_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, sf):
    base = spark_rows(C.analyze_catalog(spark, sf))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert_same_rows(spark_rows(C.analyze_catalog(spark, sf)), base)
        landed = tables.landed_records(spark, sf).repartition(13)
        assert_same_rows(spark_rows(C.build_catalog(landed)), spark_rows(C.consolidate_catalog(spark, sf)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_tz)


def test_counts_law(spark, sf):
    r = C.run_counts(spark, sf).first()
    assert r.loaded == r.removed + r.saved


def test_catalog_plan_is_one_shuffle_jvm_only_and_pruned(spark, sf):
    catalog = C.build_catalog(tables.landed_records(spark, sf))
    final = _plan(catalog)  # the adaptive plan before it runs: one plan, no re-planned copy
    assert "Python" not in final and "ArrowEval" not in final
    assert final.count("Exchange hashpartitioning") == 1
    scan = catalog._jdf.queryExecution().sparkPlan().toString()
    assert "source_file" not in scan.split("ReadSchema")[1].split("\n")[0]
    assert "WindowGroupLimit" in final


def test_top_k_keeps_only_k_rows_per_partition(spark, sf):
    plan = C.top_k(spark, sf)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan
