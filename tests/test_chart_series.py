"""The bars of the insight charts stand in drawing order."""

from catalogflow.operators.insights import chart_series


def test_top_charts_rise_and_years_follow(spark):
    # made-up insights with a tie; ranks as the insights give them
    tops = [(1, "a", 9), (2, "b", 4), (3, "c", 4)]
    years = [(1, "2019", 7), (2, "2021", 1)]
    names = {"top_organizations": "top_organisations", "top_sectors": "format_distribution", "top_tags": "top_tags"}
    rows = [(name, *bar) for name in names for bar in tops] + [("data_freshness", *bar) for bar in years]
    insights = spark.createDataFrame(rows, "insight string, rank int, label string, value bigint")
    expected = [(chart, i + 1, label, value) for chart in names.values()
                for i, (_, label, value) in enumerate(sorted(tops, key=lambda bar: (bar[2], -ord(bar[1]))))]
    expected += [("data_freshness", *bar) for bar in years]
    assert sorted(map(tuple, chart_series(insights).collect())) == sorted(expected)
    assert chart_series(insights.limit(0)).count() == 0
