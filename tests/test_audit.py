"""The audit of model inputs counts planted gaps, infinities and large values."""

from __future__ import annotations

import math

from gridcast.plans import audit
from gridcast.sources.tables import MEASURES


def test_audit_counts_planted_cells(spark):
    rows = [("a", 1.0, math.nan, 5.0), ("a", None, 2000.0, math.inf), ("a", -math.inf, -3.0, None), ("b", None, None, 1.0)]
    table = spark.createDataFrame(rows, "series_id string, wind double, current_price double, target_t14 double")
    got = audit.audit_columns(table, ["series_id"], ["wind", "current_price"], "target_t14", ["all", "no_weather"]).collect()
    found = {(r.series_id, r.feature_set): tuple(r)[2:] for r in got}
    assert found == {
        ("a", "all"): (3, 2, 2, 1, -3.0, 2000.0, 1, 1, ["current_price"]),
        ("a", "no_weather"): (3, 1, 1, 0, -3.0, 2000.0, 1, 1, ["current_price"]),
        ("b", "all"): (1, 2, 2, 0, None, None, 0, 0, []),
        ("b", "no_weather"): (1, 1, 1, 0, None, None, 0, 0, []),
    }


def test_copied_values_keep_nan_and_infinities(spark, tmp_path):
    """Thirty made-up hours with one infinite and one NaN price."""
    hours = spark.range(30).selectExpr("'s' AS series_id", "timestamp_seconds(id * 3600) AS ts", "id")
    price = "CASE id WHEN 20 THEN double('Infinity') WHEN 25 THEN double('NaN') ELSE double(id) END AS price_eur_per_mwh"
    panel = hours.selectExpr("series_id", "ts", *[f"double(id) AS {m}" for m in MEASURES if m != "price_eur_per_mwh"], price)
    panel.write.parquet(str(tmp_path / "market_history.parquet"))
    spark.createDataFrame([], "holiday_date date, name string").write.parquet(str(tmp_path / "public_holidays.parquet"))
    got = {r.feature_set: r for r in audit.audit_features(spark, str(tmp_path)).collect()}
    whole = got["all"]
    assert set(got) == set(audit.AUDITED_SETS) and whole.split == "test"
    assert (whole.n_rows, whole.n_features, whole.target_missing, whole.target_infinite) == (30, 275, 15, 1)
    # The infinite price is copied to the measure, to current_price and to the lags of the nine hours after it.
    assert whole.n_infinite == 2 + 9
