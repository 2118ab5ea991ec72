"""From featured extract lines to the scored history, and snapshot selection.

History has one row per (customer_id, data_date) — per (scope..., customer_id,
data_date) when several independent sources are processed together, such as one
history per uploaded file.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewal_health.config import ALL, LATEST_TOKENS, PoolRequest
from renewal_health.functions.cleaning import customer_key, date_or_default, number_or_zero
from renewal_health.functions.scoring import exact_parts, exact_total, exact_value
from renewal_health.operators.lines import featured_lines, with_risk
from renewal_health.operators.ranking import with_value_tier
from renewal_health.operators.repeats import split_repeats
from renewal_health.session import written

KEY = ("customer_id", "data_date")
FIRST_LINE_FIELDS = ("industry", "company_size", "renewal_type", "active_type",
                     "ownership", "city_tier")
_GREATEST = ("max_cnt", "type_cnt", "use_period", "max_success_day", "annual_value",
             "idle_high_value")
_SUMMED = ("use_times", "coverage", "two_week_trend")
HISTORY_COLUMNS = (
    "customer_id", "data_date", "industry", "company_size", "renewal_type", "active_type",
    "ownership", "city_tier", "package_products", "used_products", "use_times", "max_cnt",
    "type_cnt", "use_period", "max_success_day", "renewal_days", "annual_value",
    "coverage", "idle_high_value", "two_week_trend", "value_tier", "risk_level",
    "risk_score",
)
MERGED_COLUMNS = HISTORY_COLUMNS[:-3]
HISTORY_SCHEMA = (
    "customer_id string, data_date date, industry string, company_size string, "
    "renewal_type string, active_type string, ownership string, city_tier string, "
    "package_products array<string>, used_products array<string>, use_times double, "
    "max_cnt double, type_cnt double, use_period double, max_success_day double, "
    "renewal_days double, annual_value double, coverage double, idle_high_value int, "
    "two_week_trend double, value_tier string, risk_level string, risk_score int"
)


def _product_rows(lines: DataFrame, scope: tuple[str, ...]) -> DataFrame:
    """One row per place in a line's product lists, with `_package` and `_used`.

    Only the first row of a line holds its other values, as one struct `_line`, so aggregates
    over the rows are those over the lines and the other rows are short. A line without
    products has one row.
    """
    lists = F.arrays_zip("package_products", "used_products")
    rows = lines.select("*", F.posexplode_outer(lists).alias("_place", "_products"))
    first = F.coalesce(F.col("_place"), F.lit(0)) == 0
    values = [c for c in lines.columns if c not in (*scope, *KEY)]
    return rows.select(*scope, *KEY, F.when(first, F.struct(*values)).alias("_line"),
                       F.col("_products.package_products").alias("_package"),
                       F.col("_products.used_products").alias("_used"))


def key_parts(lines: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Everything the merge rule needs of each key, in one shuffle and in a form that more
    lines can be added to (add_parts).

    Partial aggregation runs map-side, so a key holding a large share of all lines
    (a group account) reaches the reducer as one partial row per map task, whose size
    depends on the number of different products and not on the number of lines.
    """
    def value(name: str) -> Column:
        return F.col(f"_line.{name}")

    first = F.min_by(F.struct(*map(value, (*FIRST_LINE_FIELDS, "package_products",
                                           "used_products"))), value("position"))
    return _product_rows(lines, scope).groupBy(*scope, *KEY).agg(
        F.count("_line").alias("_lines"),
        F.min(value("position")).alias("_position"),
        first.alias("_first"),
        F.sort_array(F.collect_set("_package")).alias("_all_packaged"),
        F.sort_array(F.collect_set("_used")).alias("_all_used"),
        *[F.max(value(c)).alias(c) for c in _GREATEST],
        F.min(value("renewal_days")).alias("renewal_days"),
        *[part for c in _SUMMED for part in exact_parts(c, value(c))],
    )


def single_parts(lines: DataFrame) -> DataFrame:
    """key_parts of lines that each have a key of their own, without a shuffle."""
    def products(name: str, alias: str) -> Column:
        return F.sort_array(F.array_distinct(name)).alias(alias)

    sums = []
    for c in _SUMMED:
        exact = F.col(c).try_cast("decimal(38,18)")
        sums += [exact.alias(f"_{c}_exact"), exact.isNotNull().cast("long").alias(f"_{c}_fits"),
                 F.col(c).alias(f"_{c}_sum")]
    return lines.select(
        *KEY, F.lit(1).cast("long").alias("_lines"), F.col("position").alias("_position"),
        F.struct(*FIRST_LINE_FIELDS, "package_products", "used_products").alias("_first"),
        products("package_products", "_all_packaged"), products("used_products", "_all_used"),
        *_GREATEST, "renewal_days", *sums)


def text_parts(text: DataFrame, as_of: _dt.date) -> DataFrame:
    """key_parts of many canonical text lines; only lines that share a key are shuffled."""
    parts = split_repeats(text, [customer_key("customer_id", "position"),
                                 date_or_default("data_date", as_of)])
    return single_parts(featured_lines(parts.single, as_of)).unionByName(
        key_parts(featured_lines(parts.shared, as_of)))


def add_parts(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The parts of the keys of two sets of lines, each with one row per key.

    Only keys of both sets are shuffled; most keys are in one of them.
    """
    def union(products: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(products)))).alias(products)

    sums = []
    for c in _SUMMED:
        exact = F.try_sum(f"_{c}_exact")
        sums += [exact.alias(f"_{c}_exact"),
                 F.when(exact.isNotNull(), F.sum(f"_{c}_fits")).otherwise(0).alias(f"_{c}_fits"),
                 F.sum(f"_{c}_sum").alias(f"_{c}_sum")]
    parts = split_repeats(earlier.unionByName(later), KEY)
    added = parts.shared.groupBy(*KEY).agg(
        F.sum("_lines").alias("_lines"),
        F.min("_position").alias("_position"),
        F.min_by("_first", "_position").alias("_first"),
        union("_all_packaged"), union("_all_used"),
        *[F.max(c).alias(c) for c in _GREATEST],
        F.min("renewal_days").alias("renewal_days"),
        *sums)
    return parts.single.unionByName(added)


def merged_keys(parts: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """One merged row per key from its parts.

    Keeps `_lines` (line count), the first line's lists (`_first_package`,
    `_first_used`) and the distinct products (`_all_packaged`, `_all_used`). Sums and means
    do not depend on the order or grouping in which lines were added.
    """
    total = {c: exact_total(*[F.col(f"_{c}_{part}") for part in ("exact", "fits", "sum")],
                            F.col("_lines")) for c in _SUMMED}
    return parts.select(*scope, *KEY, "_lines",
                        *[F.col(f"_first.{f}").alias(f) for f in FIRST_LINE_FIELDS],
                        F.col("_first.package_products").alias("_first_package"),
                        F.col("_first.used_products").alias("_first_used"),
                        "_all_packaged", "_all_used", total["use_times"].alias("use_times"),
                        *_GREATEST, "renewal_days",
                        *[(total[c] / F.col("_lines")).alias(c)
                          for c in ("coverage", "two_week_trend")])


def merge_lines(lines: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Lines merged into one row per key; see key_parts and merged_keys."""
    return merged_keys(key_parts(lines, scope), scope)


def resolve_merge(merged: DataFrame, collapse: Column) -> DataFrame:
    """Choose the product lists: sorted distinct unions where `collapse` holds.

    Without a repeated key every key has one line, so all other aggregates already
    equal that line's values and only the lists differ (order and repeats kept).
    """
    return merged.select(
        *[c for c in merged.columns if not c.startswith("_")],
        F.when(collapse, F.col("_all_packaged"))
         .otherwise(F.col("_first_package")).alias("package_products"),
        F.when(collapse, F.col("_all_used"))
         .otherwise(F.col("_first_used")).alias("used_products"),
    )


def single_keys(lines: DataFrame, collapse: bool) -> DataFrame:
    """What merging and resolve_merge make of lines that each have a key of their own."""
    def products(name: str) -> Column:
        return (F.sort_array(F.array_distinct(name)) if collapse else F.col(name)).alias(name)

    return lines.select(*[products(c) if c.endswith("_products") else
                          exact_value(c).alias(c) if c in _SUMMED else F.col(c)
                          for c in MERGED_COLUMNS])


def collapse_keys(lines: DataFrame, scope: tuple[str, ...] = (),
                  collapse: str = "auto", stage_path: str | None = None) -> DataFrame:
    """Merge featured lines into one row per key.

    collapse='auto' merges every key of a source as soon as any key of that source
    repeats (otherwise lists keep their order and repeats); 'always' merges
    regardless. With stage_path the aggregate is written there and read back, which
    cuts the lineage: the repeat check and the tier ranking then read the written
    keys instead of re-cleaning the extract.
    """
    merged = merge_lines(lines, scope)
    if stage_path is not None:
        merged.write.mode("errorifexists").parquet(stage_path)
        merged = lines.sparkSession.read.parquet(stage_path)
    if collapse == "always":
        return resolve_merge(merged, F.lit(True))
    if scope:
        flags = merged.groupBy(*scope).agg((F.max("_lines") > 1).alias("_collapse"))
        return resolve_merge(merged.join(flags, list(scope), "left"),
                             F.col("_collapse")).drop("_collapse")
    repeated = not merged.filter(F.col("_lines") > 1).isEmpty()
    return resolve_merge(merged, F.lit(repeated))


def score_history(merged: DataFrame, scope: tuple[str, ...] = (),
                  values: DataFrame | None = None) -> DataFrame:
    """Value tier per snapshot (over every row of the date), then risk.

    `values` may give data_date and annual_value of all rows; see with_value_tier."""
    tiered = with_value_tier(merged, [*scope, "data_date"], values=values)
    return with_risk(tiered).select(*scope, *HISTORY_COLUMNS)


def build_history(text: DataFrame, as_of: _dt.date | Column, scope: tuple[str, ...] = (),
                  collapse: str = "auto", stage_path: str | None = None) -> DataFrame:
    """Canonical text lines -> scored history (clean, features, merge, tier, risk).

    stage_path (a folder in shared storage that does not exist yet) is where the
    merged keys are written once; see collapse_keys.
    """
    lines = featured_lines(text, as_of, keep=scope)
    return score_history(collapse_keys(lines, scope, collapse, stage_path), scope)


def build_large_history(text: DataFrame, as_of: _dt.date) -> DataFrame:
    """build_history of one large extract, which shuffles only lines that share a key.

    All other lines are cleaned where they are read. The contract values that tiers are ranked
    by come with the search for shared keys, so that each line is cleaned once.
    """
    day = date_or_default("data_date", as_of)
    parts = split_repeats(text, [customer_key("customer_id", "position"), day],
                          {"data_date": day, "annual_value": number_or_zero("annual_value")})
    merged = written(merge_lines(featured_lines(parts.shared, as_of)), "merged")
    repeated = not merged.filter(F.col("_lines") > 1).isEmpty()
    keys = single_keys(featured_lines(parts.single, as_of), repeated).unionByName(
        resolve_merge(merged, F.lit(repeated)))
    shared = merged.withColumn("_hash", F.xxhash64(*KEY)).join(parts.repeated, "_hash", "left_semi")
    values = parts.values.unionByName(shared.select(*parts.values.columns))
    return score_history(keys, values=values)


def write_history(history: DataFrame, path: str, by_date: bool = False) -> None:
    """Write history partitioned by data_date, replacing only the dates it holds.

    A rebalance on data_date lets adaptive execution size the write tasks: small
    dates share a task (few files), a large date is split into advisory-size chunks
    (no single task writes a whole date). Rows that lie by date already (by_date) stay in
    their tasks: those of a table partitioned by data_date, or of a large extract, which is
    stored week by week. Rows out of order only make more files.
    """
    dealt = history if by_date else history.hint("rebalance", "data_date")
    (dealt.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("data_date").parquet(path))


def read_history(spark, path: str) -> DataFrame:
    """Stored history with the canonical column order."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)


# ----------------------------------------------------------------------------
# Snapshots

def snapshot_dates(history: DataFrame) -> DataFrame:
    """Distinct dates, newest first: data_date, label (yyyy-MM-dd), position (1 = newest).

    The date list is small (one row per week), so the ranking window runs over the
    distinct dates only.
    """
    dates = history.select("data_date").distinct()
    w = Window.orderBy(F.col("data_date").desc())
    return dates.select("data_date", F.date_format("data_date", "yyyy-MM-dd").alias("label"),
                        F.row_number().over(w).cast("int").alias("position"))


def previous_dates(history: DataFrame) -> DataFrame:
    """Each history date with the greatest earlier history date (null for the first)."""
    dates = history.select("data_date").distinct()
    w = Window.orderBy("data_date")
    return dates.select("data_date", F.lag("data_date").over(w).alias("previous_date"))


def latest_date(history: DataFrame) -> _dt.date | None:
    """The newest snapshot date (reads only the partition column of stored history)."""
    row = history.agg(F.max("data_date").alias("d")).first()
    return row["d"] if row else None


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Rows of the newest date of the whole table (not each customer's newest row)."""
    d = latest_date(history)
    if d is None:
        return history.limit(0)
    return history.filter(F.col("data_date") == F.lit(d))


def known_dates(history: DataFrame) -> list[str]:
    return [r["label"] for r in snapshot_dates(history).orderBy("position").collect()]


def resolve_snapshot(history: DataFrame, snapshot: str | None) -> _dt.date | None:
    """Turn a snapshot request into a date; an unknown date is a ValueError naming the
    known dates. None or a 'latest' token gives the newest date (None if empty)."""
    if snapshot is None or snapshot in LATEST_TOKENS:
        return latest_date(history)
    try:
        wanted = _dt.date.fromisoformat(snapshot)
    except ValueError:
        wanted = None
    if wanted is not None and wanted.isoformat() == snapshot:
        if not history.filter(F.col("data_date") == F.lit(wanted)).limit(1).isEmpty():
            return wanted
    raise ValueError(f"unknown snapshot date {snapshot}; known dates: "
                     + ", ".join(known_dates(history)))


def snapshot_at(history: DataFrame, snapshot: str) -> DataFrame:
    """Rows of one named yyyy-MM-dd date; unknown dates raise ValueError."""
    d = resolve_snapshot(history, snapshot)
    return history.filter(F.col("data_date") == F.lit(d))


def pool_condition(request: PoolRequest) -> Column:
    """The conjunctive filter of a pool request (snapshot excluded)."""
    cond = F.lit(True)
    if request.renewal_max is not None:
        cond = cond & (F.col("renewal_days") <= F.lit(float(request.renewal_max)))
    if request.industry not in (None, ALL):
        cond = cond & (F.col("industry") == F.lit(request.industry))
    if request.value_tier not in (None, ALL):
        cond = cond & (F.col("value_tier") == F.lit(request.value_tier))
    for name, value in request.effective_filters().items():
        cond = cond & (F.col(name) == F.lit(value))
    return cond


def filter_pool(snapshot: DataFrame, request: PoolRequest) -> DataFrame:
    """Apply renewal window, industry, tier and dimension equalities to a snapshot.

    Tiers and risk come from history as they are; nothing is recomputed."""
    return snapshot.filter(pool_condition(request))


def select_pool(history: DataFrame, request: PoolRequest) -> tuple[DataFrame, _dt.date | None]:
    """Snapshot selection followed by filter_pool; returns the pool and its date."""
    d = resolve_snapshot(history, request.snapshot)
    if d is None:
        return history.limit(0), None
    snap = history.filter(F.col("data_date") == F.lit(d))
    return filter_pool(snap, request), d
