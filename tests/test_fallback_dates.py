"""Fallback bar dates come in three forms; anything else is no date."""

from pyspark.sql import functions as F

from tidemark.operators.prices import fallback_bars


def test_whole_text_must_be_a_date(spark):
    texts = ["2024-01-02", "2024-01-02 00:00:00", "2024-01-02 00:00:00-05:00", "2024-01-02junk", "2024-13-02", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "landing_id long, date_text string").withColumns(
        {c: F.lit("1") for c in ("open", "high", "low", "close", "volume", "adj_close")} | {"symbol": F.lit("ABC"), "has_adj": F.lit(True), "landed_at": F.current_timestamp()}
    )
    found = [str(r["trade_date"]) for r in fallback_bars(rows).orderBy("landing_id").collect()]
    assert found == ["2024-01-02"] * 3 + ["None"] * 3
