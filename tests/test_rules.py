"""Cell-level rules: numbers, dates, product lists, bands, risk and header matching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from renewal_health.functions import cleaning as C
from renewal_health.functions.scoring import exact_sum, exact_value
from renewal_health.operators.history import build_history
from renewal_health.plans.questions import route_questions
from renewal_health.sources.headers import match_headers

AS_OF = dt.date(2026, 6, 20)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers(spark):
    vals = ["12", " 3.5 ", "-2", ".5", "1.", "1e3", "1,024", "nan", "inf", "12次", "x", None,
            "", "¥120000", "1e400", "+7", "12d", "1f", "0x1p3", "Infinity", "-NaN", "1e", ".",
            "5.e3", "1_000"]
    got = _one(spark, C.number_or_zero, vals)
    assert got == [12.0, 3.5, -2.0, 0.5, 1.0, 1000.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0,
                   0.0, 7.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 5000.0, 0.0]


def test_dates(spark):
    vals = ["2026-08-15", "2026/8/15", "20260815", "2026-08-15 00:00:00", "2026.08.15",
            "46249", "bad", "待定", "2026-13-40", "", None, "2026-02-30", " 2026-8-1T10:00"]
    got = _one(spark, lambda c: C.date_or_default(c, AS_OF), vals)
    d = dt.date(2026, 8, 15)
    assert got == [d, d, d, d, d, AS_OF, AS_OF, AS_OF, AS_OF, AS_OF, AS_OF, AS_OF,
                   dt.date(2026, 8, 1)]


def test_products(spark):
    vals = ["a；b", "a,, a ", "a，b、c;d/e", None, "  ", " P4,P5;;P6 | x ", "　a\n,b　"]
    got = _one(spark, C.split_products, vals)
    assert got == [["a；b"], ["a", "a"], ["a", "b", "c", "d", "e"], [], [],
                   ["P4", "P5", "P6", "x"], ["a", "b"]]


def test_customer_key(spark):
    df = spark.createDataFrame([(None, 5), ("", 6), ("QY1 ", 7)], "c string, p bigint")
    got = [r[0] for r in df.select(C.customer_key("c", "p")).collect()]
    assert got == ["ROW-5", "ROW-6", "QY1 "]


# Boundary lines written to reach every branch of the rules (made up for the test).
BOUNDARY = [
    ("E01", "2026-08-15", "A", None, "a|b", "a|b", "10", None, "29", "100", None, None, None, None),
    ("E02", "2026-08-15", "A", None, "a|b", "a|b", "10", "2", "30", "100", None, None, None, None),
    ("E03", "2026-08-15", "A", None, "a|b|c", "a", "10", None, "91", "100", None, None, None, None),
    ("E04", "2026-08-15", "B", None, "a|b|c|d|e", "a，b、c;d/e", "10", None, "90", "200",
     "10", "10", "5", "5"),
    ("E05", "2026-08-15", "B", None, "a|b|c|d|e", "a|b|c|d|e", "10", None, "90", "200",
     "10", "10", "5", "4"),
    ("E06", "2026-08-15", "B", None, "简历快读|智能邀约|超级聊聊|a|b|c", "a|b|c", "10", None,
     "60", "200", None, None, None, None),
    ("E07", "2026-08-15", None, None, None, None, "x", None, "-1", "300", None, None, None, None),
    (None, "2026-08-15", "C", "自动续约", None, "a|a", "1", None, None, "400", None, None, None,
     None),
    ("E09", "2026-08-15", "C", None, "简历快读|智能邀约", "简历快读", "5", None, "100", "500",
     None, None, None, None),
    ("E09", "2026-08-15", "D", None, "简历快读|智能邀约", "智能邀约", "7", None, "20", "450",
     None, None, None, None),
    ("E10", "2026-08-15", "D", None, "a|b|c", "a|b|c", "9", None, "200", "600", None, None,
     None, None),
    ("E11", "bad", "D", None, "a", "a", "1", None, "45", "100", None, None, None, None),
]
BOUNDARY_COLS = ["customer_id", "data_date", "industry", "renewal_type", "package_products",
                 "used_products", "use_times", "type_cnt", "renewal_days", "annual_value",
                 "week_5", "week_6", "week_7", "week_8"]
# customer: (coverage, idle, trend, renewal band, active band, tier, risk, score)
EXPECTED = {
    "E01": (1.0, 0, 0.0, "临期续约", "高活跃", "普通", "高危流失", 55),
    "E02": (1.0, 0, 0.0, "临期续约", "高活跃", "普通", "中危预警", 43),
    "E03": (1 / 3, 0, 0.0, "远期续约", "低活跃", "普通", "体验引导", 29),
    "E04": (1.0, 0, -0.5, "近期续约", "高活跃", "普通", "续费/增购", 18),
    "E05": (1.0, 0, -0.55, "近期续约", "高活跃", "普通", "中危预警", 18),
    "E06": (0.5, 3, 0.0, "近期续约", "中活跃", "普通", "中危预警", 46),
    "E07": (0.0, 0, 0.0, "nan", "未活跃", "重点", "高危流失", 55),
    "ROW-8": (1.0, 0, 0.0, "自动续约", "高活跃", "重点", "高危流失", 55),
    "E09": (0.5, 1, 0.0, "远期续约", "中活跃", "高价值", "高危流失", 62),
    "E10": (1.0, 0, 0.0, "远期续约", "高活跃", "高价值", "健康", 12),
    "E11": (1.0, 0, 0.0, "近期续约", "高活跃", "高价值", "中危预警", 43),
}


def test_boundary_rows(spark):
    rows = [(i + 1, *r) for i, r in enumerate(BOUNDARY)]
    df = spark.createDataFrame(rows, "position bigint, " + ", ".join(f"{c} string" for c in BOUNDARY_COLS))
    for c in ["company_size", "active_type", "ownership", "city_tier", "max_cnt", "use_period",
              "max_success_day", "week_1", "week_2", "week_3", "week_4"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    hist = {r["customer_id"]: r for r in build_history(df, AS_OF).collect()}
    assert set(hist) == set(EXPECTED)
    for cid, (cov, idle, trend, ren, act, tier, level, score) in EXPECTED.items():
        r = hist[cid]
        assert abs(r["coverage"] - cov) < 1e-9, cid
        assert (r["idle_high_value"], r["renewal_type"], r["active_type"]) == (idle, ren, act), cid
        assert abs(r["two_week_trend"] - trend) < 1e-9, cid
        assert (r["value_tier"], r["risk_level"], r["risk_score"]) == (tier, level, score), cid
    e09 = hist["E09"]
    assert e09["industry"] == "C" and e09["use_times"] == 12.0
    assert hist["E11"]["data_date"] == AS_OF
    assert hist["E07"]["industry"] == "未提供"


def test_header_matching():
    m = match_headers(["Customer ID", "Snapshot-Date", "年合同金额（元）", "renewal_days"])
    assert m["customer_id"] == "Customer ID"
    assert m["data_date"] == "Snapshot-Date"
    assert m["annual_value"] == "年合同金额（元）"
    assert m["renewal_days"] == "renewal_days"
    assert m["renewal_type"] is None


def test_regional_layout_headers():
    cols = ["line_no", "cust_id", "snapshot_date", "industry_name", "company_scale",
            "ownership_type", "city_tier_level", "packaged_products", "used_product",
            "total_use_times", "type_count", "renewal_days_left", "annual_contract_value",
            "exported_at"]
    m = match_headers(cols)
    assert m == {
        "customer_id": "cust_id", "data_date": "snapshot_date", "industry": "industry_name",
        "company_size": "company_scale", "renewal_type": None, "active_type": None,
        "ownership": "ownership_type", "city_tier": "city_tier_level",
        "package_products": "packaged_products", "used_products": "used_product",
        "use_times": "total_use_times", "max_cnt": None, "type_cnt": "type_count",
        "use_period": None, "max_success_day": None, "renewal_days": "renewal_days_left",
        "annual_value": "annual_contract_value"}


def test_question_routing(spark):
    qs = spark.createDataFrame([(1, "请问各行业的客户数和平均覆盖率？"), (2, "按企业规模看高危客户"),
                                (3, "续约风险"), (4, "活跃度分布")], "id int, question string")
    got = {r["id"]: (r["dimension"], r["template"]) for r in route_questions(qs).collect()}
    assert got == {1: ("industry", "overview"), 2: ("company_size", "risk"),
                   3: ("renewal_type", "risk"), 4: ("active_type", "overview")}


def test_exact_value_is_the_exact_sum_of_one_value(spark):
    values = [0.0, -0.0, 1 / 3, -2 / 3, 0.1, 0.09999999999999999, 1 / 29, 1 / 997, 1e-12, 3e-19,
              77.0, 1e17 + 16, 1e25, -1e300, float("inf"), float("nan"), None]
    rows = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    got = rows.groupBy("id").agg(exact_sum("v").alias("sum"), F.first("v").alias("v")).select(
        "id", F.col("sum").cast("string").alias("sum"), exact_value("v").cast("string").alias("one"))
    for r in got.collect():
        assert r["one"] == r["sum"], values[r["id"]]
