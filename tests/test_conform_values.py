"""Two layouts merged into one history, worked out by hand."""

from __future__ import annotations

import datetime as dt

from renewal_health.jobs.conform_jobs import conform_extracts

MAIN = ("row_no long, customer_id string, data_date string, industry string, package_products string, "
        "used_products string, use_times string, type_cnt string, renewal_days string, "
        "annual_value string, extracted_at timestamp")
REGIONAL = ("line_no long, cust_id string, snapshot_date string, industry_name string, "
            "packaged_products string, used_product string, total_use_times string, type_count string, "
            "renewal_days_left string, annual_contract_value string, exported_at timestamp")


def test_merged_values(spark, scratch):
    at = dt.datetime(2026, 6, 8)
    main = [(5, "QY1", "2026-06-06", "IT", "A,B", "B", "10", "1", "40", "100", at),
            (9, None, "2026-06-06", "IT", "A", "A", "1", "1", "10", "50", at),
            (12, "QY2", "bad", None, None, "C", "4", None, "200", "70", at)]
    regional = [(3, "", "2026/6/6", "Bank", "D", "D", "2", "1", "5", "60", at),
                (1, "QY1", "2026/6/6", "Bank", "C", "C,A", "6", "2", "30", "90", at)]
    spark.createDataFrame(main, MAIN).write.parquet(f"{scratch}/usage_extract.parquet")
    spark.createDataFrame(regional, REGIONAL).write.parquet(f"{scratch}/usage_extract_cn.parquet")
    rows = {(r["customer_id"], str(r["data_date"])): r for r in conform_extracts(spark, scratch).collect()}
    # Lines in order: main 5, 9, 12, then regional 1, 3; the second and fifth have no customer.
    assert set(rows) == {("QY1", "2026-06-06"), ("ROW-2", "2026-06-06"), ("QY2", "2026-06-20"),
                         ("ROW-5", "2026-06-06")}
    both = rows["QY1", "2026-06-06"]
    assert both["industry"] == "IT"  # the main extract comes first
    assert both["package_products"] == ["A", "B", "C"] and both["used_products"] == ["A", "B", "C"]
    assert (both["use_times"], both["type_cnt"], both["renewal_days"], both["annual_value"]) == (16, 2, 30, 100)
    assert both["coverage"] == (1 / 2 + 1) / 2  # the second line uses more than it bought
    assert both["value_tier"] == "高价值"
    assert rows["ROW-2", "2026-06-06"]["value_tier"] == "普通"
    assert rows["ROW-5", "2026-06-06"]["value_tier"] == "重点"
    late = rows["QY2", "2026-06-20"]
    assert late["industry"] == "未提供" and late["package_products"] == ["C"] and late["type_cnt"] == 1
