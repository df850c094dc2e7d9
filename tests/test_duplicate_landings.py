"""Repeated rows in landed bar files; all rows are made up for the test."""

from tidemark.plans.prices import duplicate_landings


def test_repeats_are_counted_after_rows_are_dealt_out(spark, tmp_path):
    rows = [(1, "AAA", "1.0"), (1, "AAA", "1.0"), (1, "AAA", None), (1, "AAA", None), (1, "BBB", "1.0"), (2, "AAA", "1.0"), (2, "AAA", "1.00"), (None, "AAA", "1.0"), (None, "AAA", "1.0")]
    spark.createDataFrame(rows, "landing_id long, symbol string, close string").write.parquet(str(tmp_path / "bar_feed.parquet"))
    found = duplicate_landings(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {(1, 5, 3), (None, 2, 1)}
    plan = duplicate_landings(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.split("Exchange")[-1]
