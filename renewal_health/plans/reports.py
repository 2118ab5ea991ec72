"""Whole reports for many pool definitions at once, in one pass each for numbers, products
and priority lists.

History is first reduced to cells of equal date, dimension values and window step, where a
step is the shortest requested window that a row falls into. Sums, product credits and
lists of the first customers can all be merged, so a definition's report is merged from the
cells that it covers, and its work doesn't depend on the number of customers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewal_health.config import PRIORITY_LIST_SIZE, RISK_LEVELS, RISK_UPSELL, SEGMENT_FIELDS
from renewal_health.functions.scoring import exact_sum, is_at_risk, round_half_even, whole_number
from renewal_health.operators import metrics as M
from renewal_health.plans.pools import WILDCARD, masked_cells
from renewal_health.session import written

# The dimensions that a definition may fix; it has a key k_<dimension> for each.
POOL_DIMS = (*SEGMENT_FIELDS, "value_tier")
_KEYS = ("data_date", *[f"k_{d}" for d in POOL_DIMS])
_LEVELS = tuple(f"level_{i}" for i in range(len(RISK_LEVELS)))
_COUNTS = ("n", "active", "at_risk", "upsell", *_LEVELS)
_MEASURES = (*_COUNTS, "coverage_sum", "idle_sum", "use_sum")


def _with_step(rows: DataFrame, windows: list[float]) -> DataFrame:
    """Rows within the longest window, with the shortest window they fall into as `step`."""
    days = F.col("renewal_days")
    step = reduce(lambda rest, w: F.when(days <= w, F.lit(w)).otherwise(rest),
                  sorted(windows, reverse=True), F.lit(None).cast("double"))
    return rows.withColumn("step", step).filter(F.col("step").isNotNull())


def _asked_for(cells: DataFrame, specs: DataFrame) -> DataFrame:
    """Cells under each key that some definition has: a value or WILDCARD per dimension."""
    bits = sum(F.when(F.col(f"k_{d}") == WILDCARD, F.lit(1 << i)).otherwise(F.lit(0))
               for i, d in enumerate(POOL_DIMS))
    # At most 2^5 combinations of free dimensions exist.
    masks = sorted(r[0] for r in specs.select(bits).distinct().collect())
    return masked_cells(cells, POOL_DIMS, masks).join(
        specs.select(*_KEYS).distinct(), list(_KEYS), "left_semi")


def _in_window(cells: DataFrame, specs: DataFrame, *more: str) -> DataFrame:
    """Merged cells of each definition, by key and window."""
    return cells.join(specs, [*_KEYS, *more]).filter(F.col("step") <= F.col("window"))


def _sums() -> list[Column]:
    return [*[F.sum(c).alias(c) for c in (*_COUNTS, "coverage_sum", "idle_sum")],
            exact_sum("use_sum").alias("use_sum")]


def pool_sums(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Sums per definition, period, field and value of the field.

    A definition has the segment fields of its focus for its own date, and industry, whose
    values add up to the whole pool, for the date before as well.
    """
    cells = rows.groupBy("data_date", *POOL_DIMS, "step").agg(
        F.count("*").alias("n"), F.count_if(F.col("use_times") > 0).alias("active"),
        F.count_if(is_at_risk("risk_level")).alias("at_risk"),
        F.count_if(F.col("risk_level") == RISK_UPSELL).alias("upsell"),
        *[F.count_if(F.col("risk_level") == level).alias(c)
          for c, level in zip(_LEVELS, RISK_LEVELS)],
        F.sum(F.col("coverage").cast("decimal(30,18)")).alias("coverage_sum"),
        F.sum("idle_high_value").alias("idle_sum"), exact_sum("use_times").alias("use_sum"))
    industry = F.array(F.lit("industry"))
    now = specs.withColumns({"period": F.lit(0), "fields": F.array_union("focus", industry)})
    before = specs.filter("previous_date is not null").withColumns(
        {"data_date": F.col("previous_date"), "period": F.lit(1), "fields": industry})
    wanted = now.unionByName(before).select(
        "spec_id", "period", "window", *_KEYS, F.explode("fields").alias("field"))
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))
                      for f in SEGMENT_FIELDS])
    keyed = _asked_for(cells, wanted).select(*_KEYS, "step", *_MEASURES, F.inline(pairs))
    merged = keyed.groupBy(*_KEYS, "step", "field", "value").agg(*_sums())
    return _in_window(merged, wanted, "field").groupBy(
        "spec_id", "period", "field", "value").agg(*_sums())


def pool_products(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Per definition and product: credited uses and customers, as product_usage has them."""
    total = [F.sum("credits").alias("credits"), F.sum("elements").alias("elements")]
    cells = M.product_credits(rows, keep=("data_date", *POOL_DIMS, "step")).groupBy(
        "data_date", *POOL_DIMS, "step", "product").agg(
        F.sum(F.col("credit").cast("decimal(38,0)")).alias("credits"),
        F.count("*").alias("elements"))
    merged = _asked_for(cells, specs).groupBy(*_KEYS, "step", "product").agg(*total)
    return _in_window(merged, specs).groupBy("spec_id", "product").agg(*total).select(
        "spec_id", "product", whole_number(F.col("credits")).alias("use_times"),
        F.col("elements").alias("customers"))


def pool_priorities(rows: DataFrame, specs: DataFrame,
                    size: int = PRIORITY_LIST_SIZE) -> DataFrame:
    """Per definition: rank and id of the first `size` customers, as priority_customers.

    The first of a pool are among the first of each of its cells, so lists are cut to `size`
    before each merge.
    """
    order = [F.desc("risk_score"), F.desc("annual_value"), F.asc("customer_id")]

    def first(lists: DataFrame, *group: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        return lists.withColumn("rank", place).filter(F.col("rank") <= size)

    best = first(rows.select("data_date", *POOL_DIMS, "step", "risk_score", "annual_value",
                             "customer_id"), "data_date", *POOL_DIMS, "step")
    merged = first(_asked_for(best, specs).drop(*POOL_DIMS), *_KEYS, "step")
    return first(_in_window(merged, specs), "spec_id").select("spec_id", "rank", "customer_id")


def long_rows(df: DataFrame, section: str, key: Column, metrics: tuple[str, ...]) -> DataFrame:
    """A table as (spec_id, section, key, metric, value) rows, one per metric column."""
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in metrics])
    return df.select("spec_id", F.lit(section).alias("section"), key.alias("key"),
                     F.inline(cells))


def _summary(sums: DataFrame) -> DataFrame:
    """Names the sums as the metrics of pool_summary, report_kpis and segment_breakdowns."""
    mean = lambda c: F.coalesce(round_half_even(F.try_divide(c, "n"), 3), F.lit(0.0))
    return sums.withColumns({
        "customers": F.col("n"), "high_risk": F.col("at_risk"), "active_customers": F.col("active"),
        "avg_coverage": mean("coverage_sum"), "avg_usage": mean("use_sum"),
        "avg_idle": mean("idle_sum"), "total_uses": whole_number(F.col("use_sum"))})


def pool_reports(history: DataFrame, specs: DataFrame, analysis: bool = False) -> DataFrame:
    """(spec_id, section, key, metric, value): the weekly report of every definition's pool.

    specs has spec_id, data_date, previous_date (null without an earlier date), window in
    days to expiry, a key k_<dim> per dimension of POOL_DIMS and the list `focus`. With
    `analysis`, the pool analysis is added: summary, industries, comparison and priority list.
    An empty pool has zeros for its summary numbers and no rows for the rest.
    """
    specs = written(specs, "pool-definitions")
    limits = [r[0] for r in specs.select("window").distinct().collect()]
    dates = specs.select(F.explode(F.array_compact(F.array("data_date", "previous_date")))).distinct()
    rows = _with_step(history.filter(F.col("data_date").isin([r[0] for r in dates.collect()])), limits)
    sums = written(pool_sums(rows, specs), "pool-sums")
    products = written(pool_products(rows, specs), "pool-products")

    whole = sums.filter("field = 'industry'").groupBy("spec_id", "period").agg(*_sums())
    pools = _summary(specs.select("spec_id", F.explode(F.when(
        F.col("previous_date").isNull(), F.array(F.lit(0))).otherwise(
        F.array(F.lit(0), F.lit(1)))).alias("period")).join(
        whole, ["spec_id", "period"], "left").fillna(0))
    now = pools.filter("period = 0")
    before = pools.filter("period = 1").select(
        "spec_id", *[F.col(m).alias(f"prev_{m}") for m in M.SUMMARY_METRICS])
    comparison = M.with_deltas(now.join(before, "spec_id"), ["spec_id"])
    changes = M.delta_direction(comparison, ("spec_id",)).withColumn(
        "direction", F.when(F.col("direction") == "up", 1).when(F.col("direction") == "down", -1)
        .otherwise(0))
    risk = now.select("spec_id", F.posexplode(F.array(*[
        F.struct(F.lit(level).alias("risk_level"), F.col(c).alias("customers"))
        for c, level in zip(_LEVELS, RISK_LEVELS)])).alias("position", "level")).select(
        "spec_id", "position", "level.*")
    values = _summary(sums.filter("period = 0"))
    segments = values.join(specs.select("spec_id", F.explode("focus").alias("field")),
                           ["spec_id", "field"])
    chart = M.chart_series(products, risk, segments, None, ("spec_id",))

    none = F.lit("")
    actions = now.select("spec_id", F.col("n").alias("total"), F.col(_LEVELS[0]).alias("high"),
                         F.col(_LEVELS[1]).alias("medium"), "upsell")
    parts = [
        long_rows(risk, "risk", F.col("risk_level"), ("customers",)),
        long_rows(segments, "segments", F.concat_ws("/", "field", "value"),
                  ("customers", "avg_coverage", "avg_usage", "high_risk")),
        long_rows(products, "products", F.col("product"), ("use_times", "customers")),
        long_rows(now.withColumn("coverage_text", F.col("avg_coverage")), "kpis", none,
                  ("customers", "active_customers", "total_uses", "coverage_text", "at_risk")),
        long_rows(actions, "actions", none, ("total", "high", "medium", "upsell")),
        long_rows(changes, "changes", F.col("metric"), ("delta", "direction")),
        long_rows(chart, "chart", F.concat_ws("/", "chart", "label"), ("position",)),
    ]
    if analysis:
        parts += [
            long_rows(now, "summary", none, M.SUMMARY_METRICS),
            long_rows(values.filter("field = 'industry'"), "industry", F.col("value"),
                      ("customers", "avg_coverage", "avg_idle", "high_risk")),
            long_rows(comparison, "comparison", none,
                      tuple(c for c in comparison.columns if c != "spec_id")),
            long_rows(pool_priorities(rows, specs), "priority", F.col("customer_id"), ("rank",)),
        ]
    return reduce(DataFrame.unionByName, parts)
