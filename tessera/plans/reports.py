"""Reports over the stages of a resale run: audits, scorecards and price analytics.

Every report is a DataFrame built from :class:`~tessera.plans.resale.ResaleRun`
stages with grouped aggregates first and windows only over aggregated rows
(or with a rank limit, which Spark applies inside each task before the
shuffle), so no raw group is ever gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.dedup import first_rows, kept_ids
from tessera.operators.joins import many_rows
from tessera.operators.quantiles import approx_quantiles, exact_quantiles
from tessera.plans.resale import (
    DUPLICATE_KEY,
    PEER_GROUP,
    ROW_ID,
    ResaleRun,
    dedup_rank,
)

UNIT_COLUMNS = ("town", "street_name", "block", "storey_range", "floor_area_sqm",
                "flat_model", "lease_commence_date")


def _sum_int(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def _month_index(d: Column) -> Column:
    """Months since year 0, so calendar months become consecutive integers."""
    return F.year(d) * 12 + F.month(d) - 1


# ---- failures --------------------------------------------------------------

def failure_reason_counts(run: ResaleRun) -> DataFrame:
    return run.failed.groupBy("failure_reason").agg(F.count(F.lit(1)).alias("row_count"))


def failure_codes(failed: DataFrame) -> DataFrame:
    """One row per (failed row, single code)."""
    return failed.withColumn("code", F.explode(F.split(F.col("failure_reason"), r"\|")))


def failure_code_breakdown(run: ResaleRun) -> DataFrame:
    per_code = failure_codes(run.failed).groupBy("code").agg(F.count(F.lit(1)).alias("row_count"))
    staged = run.staging.agg(F.count(F.lit(1)).alias("_staged"))
    return _share_join(per_code, staged)


def _share_join(per_code: DataFrame, staged: DataFrame) -> DataFrame:
    # A one-row aggregate joined on a constant key: a broadcast of one row.
    return per_code.withColumn("_k", F.lit(1)).join(
        F.broadcast(staged.withColumn("_k", F.lit(1))), "_k", "inner").select(
        "code", "row_count", (F.col("row_count") / F.col("_staged")).alias("share_of_staged"))


def failure_examples(run: ResaleRun, k: int = 5) -> DataFrame:
    rows = failure_codes(run.failed)
    w = Window.partitionBy("code").orderBy("source_path", "source_row_number")
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "code", F.col("rank").cast("int"), "source_path", "source_row_number", "failure_reason",
        "month", "town", "storey_range", "resale_price")


def _outcome_counts(run: ResaleRun, by: str) -> DataFrame:
    """Per key: rows before validation, rule failures, duplicate losses, kept and flagged rows.

    Every count comes from its own stage, so that rows lost between stages show.
    """
    stages = {"staged_rows": run.standardized, "validation_failed": run.validation_failures,
              "duplicate_failed": run.duplicate_rejects, "cleaned_rows": run.cleaned,
              "anomalies": run.anomaly_review}
    rows = [df.select(by, F.lit(name).alias("stage")) for name, df in stages.items()]
    return reduce(DataFrame.unionByName, rows).groupBy(by).agg(
        *[_sum_int(F.col("stage") == name).alias(name) for name in stages])


def source_file_quality_scorecard(run: ResaleRun) -> DataFrame:
    return _outcome_counts(run, "source_path").select(
        "source_path", F.substring_index("source_path", "/", -1).alias("source_file"),
        "staged_rows", "validation_failed", "duplicate_failed", "cleaned_rows", "anomalies",
        ((F.col("validation_failed") + F.col("duplicate_failed")) / F.col("staged_rows"))
        .alias("failure_share"))


def month_quality_counts(run: ResaleRun) -> DataFrame:
    return _outcome_counts(run, "month_date").drop("anomalies")


# ---- duplicates ------------------------------------------------------------

def duplicate_group_report(run: ResaleRun) -> DataFrame:
    groups = run.repeated.groupBy(*DUPLICATE_KEY).agg(
        F.count(F.lit(1)).alias("group_rows"),
        F.count_distinct("resale_price").alias("distinct_prices"),
        F.min("resale_price").alias("min_price"),
        F.max("resale_price").alias("max_price"),
        F.count_distinct("source_path").alias("file_count"),
        F.min(F.struct((-F.col("resale_price")).alias("p"), "source_path",
                       "source_row_number")).alias("_best"),
    ).where(F.col("group_rows") >= 2)
    return groups.select(
        *DUPLICATE_KEY, "group_rows", "distinct_prices", "min_price", "max_price", "file_count",
        F.col("_best.source_path").alias("kept_source_path"),
        F.col("_best.source_row_number").alias("kept_source_row_number"))


def cross_file_duplicates(run: ResaleRun) -> DataFrame:
    """Rejects per file, split by whether the kept row of their key is in the same file.

    Rows are first reduced to one row per (key, file) before meeting the
    winners, so a hot key moves only a few rows.
    """
    per_key_file = run.repeated.groupBy(*DUPLICATE_KEY, "source_path") \
        .agg(F.count(F.lit(1)).alias("_n"))
    kept = first_rows(run.repeated, DUPLICATE_KEY, dedup_rank(), ROW_ID)
    win = kept_ids(kept, DUPLICATE_KEY, ROW_ID).select(*[F.col(c).alias(f"_w_{c}") for c in DUPLICATE_KEY],
                                       F.col("kept_source_path"))
    cond = None
    for c in DUPLICATE_KEY:
        term = per_key_file[c].eqNullSafe(win[f"_w_{c}"])
        cond = term if cond is None else cond & term
    joined = per_key_file.join(many_rows(win), cond, "inner")
    same = F.col("source_path") == F.col("kept_source_path")
    rejected_same = F.when(same, F.col("_n") - 1).otherwise(0)
    rejected_other = F.when(same, 0).otherwise(F.col("_n"))
    return joined.groupBy("source_path").agg(
        F.sum(rejected_same + rejected_other).cast("bigint").alias("rejected_rows"),
        F.sum(rejected_same).cast("bigint").alias("same_file"),
        F.sum(rejected_other).cast("bigint").alias("other_file"),
    ).where(F.col("rejected_rows") > 0)


def ordered_preview(run: ResaleRun, n: int = 10) -> DataFrame:
    order = [F.col(c).asc_nulls_last() for c in DUPLICATE_KEY] + [
        F.col("resale_price").desc(), F.col("source_path").asc(), F.col("source_row_number").asc()]
    top = run.duplicate_rejects.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "month", "town", "flat_type", "block", "street_name", "resale_price",
        "source_file", "source_path", "source_row_number")


# ---- outliers --------------------------------------------------------------

def anomaly_rate_by_peer_group(run: ResaleRun) -> DataFrame:
    fences = run.peer_quartiles.select(*[F.col(c).alias(f"_f_{c}") for c in PEER_GROUP],
                                       "lower_fence", "upper_fence")
    c = run.cleaned
    cond = None
    for g in PEER_GROUP:
        term = c[g].eqNullSafe(fences[f"_f_{g}"])
        cond = term if cond is None else cond & term
    j = c.join(fences, cond, "left")
    flagged = F.col("is_anomalous_price")
    return j.groupBy(*PEER_GROUP).agg(
        F.count(F.lit(1)).alias("row_count"),
        _sum_int(flagged).alias("flagged"),
        _sum_int(flagged & (F.col("price_per_sqm") > F.col("upper_fence"))).alias("flagged_high"),
        _sum_int(flagged & (F.col("price_per_sqm") < F.col("lower_fence"))).alias("flagged_low"),
    ).withColumn("flagged_share", F.col("flagged") / F.col("row_count"))


def review_sample_per_town(run: ResaleRun, per_town: int = 20, seed: int | None = None) -> DataFrame:
    """A uniform sample without replacement of at most ``per_town`` flagged rows per town.

    Each row draws a random key; the smallest keys of a town win. The rank
    limit is applied inside every task before the shuffle, so a town with
    most of the flagged rows still ships at most ``per_town`` rows per task.
    """
    r = F.rand(seed) if seed is not None else F.rand()
    keyed = run.anomaly_review.withColumn("_r", r)
    w = Window.partitionBy("town").orderBy("_r", "source_path", "source_row_number")
    return keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= per_town) \
        .select("town", "source_path", "source_row_number", "month", "flat_type",
                "resale_price", "price_per_sqm")


def approx_peer_quartile_flags(run: ResaleRun, accuracy: int = 10000) -> DataFrame:
    q = approx_quantiles(run.priced, PEER_GROUP, "price_per_sqm",
                         {"q1_approx": 0.25, "q3_approx": 0.75}, accuracy=accuracy)
    k = F.lit(float(run.settings.anomaly_iqr_multiplier))
    iqr = F.col("q3_approx") - F.col("q1_approx")
    fences = q.select(*[F.col(c).alias(f"_f_{c}") for c in PEER_GROUP], "q1_approx", "q3_approx",
                      (F.col("q1_approx") - k * iqr).alias("_lo"),
                      (F.col("q3_approx") + k * iqr).alias("_hi"))
    p = run.priced
    cond = None
    for g in PEER_GROUP:
        term = p[g].eqNullSafe(fences[f"_f_{g}"])
        cond = term if cond is None else cond & term
    v = F.col("price_per_sqm")
    return p.join(fences, cond, "inner").groupBy(*PEER_GROUP).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.first("q1_approx").alias("q1_approx"),
        F.first("q3_approx").alias("q3_approx"),
        _sum_int((v < F.col("_lo")) | (v > F.col("_hi"))).alias("flagged"))


# ---- identifiers -----------------------------------------------------------

def identifier_collisions(run: ResaleRun) -> DataFrame:
    ids = run.transformed.select("source_path", "source_row_number", "resale_identifier")
    hashes = run.hashed.select("source_path", "source_row_number", "hashed_resale_identifier")
    joined = ids.join(many_rows(hashes), ["source_path", "source_row_number"], "inner")
    per_id = joined.groupBy("resale_identifier").agg(F.count(F.lit(1)).alias("n"))
    id_side = per_id.agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_identifiers"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("rows_sharing_identifier"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("largest_group"),
        _sum_int(F.col("n") > 1).alias("colliding_identifiers"),
    )
    hash_side = joined.groupBy("hashed_resale_identifier").agg(F.lit(1).alias("_x")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_hashes"))
    return one_row_join(id_side, hash_side).select(
        "row_count", "distinct_identifiers", "distinct_hashes", "rows_sharing_identifier",
        "largest_group", "colliding_identifiers")


def one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side (a broadcast of one row)."""
    return a.withColumn("_k", F.lit(1)).join(F.broadcast(b.withColumn("_k", F.lit(1))), "_k") \
        .drop("_k")


def hash_cardinality(run: ResaleRun) -> DataFrame:
    ids = run.transformed.groupBy("resale_identifier").agg(F.lit(1).alias("_x")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_identifiers"))
    hashes = run.hashed.groupBy("hashed_resale_identifier").agg(F.lit(1).alias("_x")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_hashes"))
    return one_row_join(ids, hashes).withColumn(
        "preserved", F.col("distinct_identifiers") == F.col("distinct_hashes"))


class HashCardinalityLost(RuntimeError):
    """Hashing merged distinct identifiers."""


def require_hash_cardinality(check: DataFrame) -> None:
    row = check.collect()[0]
    if not row.preserved:
        raise HashCardinalityLost(
            f"{row.distinct_identifiers} distinct identifiers but {row.distinct_hashes} hashes")


# ---- zones and reconciliation ----------------------------------------------

ZONES = ("master", "validation_failed", "duplicate_failed", "anomaly_review", "cleaned",
         "transformed", "hashed", "failed_total")


def zone_row_counts(run: ResaleRun) -> DataFrame:
    """Row counts of every zone, in one job over a union of per-zone counts."""
    parts = {
        "master": run.staging,
        "validation_failed": run.validation_failures,
        "duplicate_failed": run.duplicate_rejects,
        "anomaly_review": run.anomaly_review,
        "cleaned": run.cleaned,
        "transformed": run.transformed,
        "hashed": run.hashed,
        "failed_total": run.failed,
    }
    counted = None
    for name, df in parts.items():
        one = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")) \
            .select(F.lit(name).alias("zone"), "row_count")
        counted = one if counted is None else counted.unionByName(one)
    return counted


def reconciliation_checks(run: ResaleRun) -> DataFrame:
    counts = zone_row_counts(run)
    wide = counts.groupBy().pivot("zone", list(ZONES)).agg(F.first("row_count"))
    flags = run.cleaned.agg(_sum_int(F.col("is_anomalous_price")).alias("_flags"))
    dup_keys = run.cleaned.groupBy(*DUPLICATE_KEY).agg(F.count(F.lit(1)).alias("n")) \
        .agg(F.coalesce(F.max("n"), F.lit(0)).alias("_largest_key"))
    hc = hash_cardinality(run).select("preserved")
    side = one_row_join(one_row_join(one_row_join(wide, flags), dup_keys), hc)
    return side.select(
        (F.col("master") == F.col("cleaned") + F.col("failed_total")).alias("reconciled"),
        (F.col("_flags") == F.col("anomaly_review")).alias("anomalies_retained_in_cleaned"),
        F.col("preserved").alias("hash_cardinality_preserved"),
        (F.col("_largest_key") <= 1).alias("cleaned_has_no_duplicate_keys"),
        ((F.col("cleaned") == F.col("transformed")) & (F.col("transformed") == F.col("hashed")))
        .alias("zone_sizes_equal"),
    )


# ---- price analytics -------------------------------------------------------

def monthly_price_summary(run: ResaleRun) -> DataFrame:
    g = ["month_date", "town", "flat_type"]
    base = run.cleaned.groupBy(*g).agg(F.count(F.lit(1)).alias("sales"),
                                       F.avg("resale_price").alias("mean_price"))
    mp = exact_quantiles(run.cleaned, g, "resale_price", {"median_price": 0.5}, "_n1").drop("_n1")
    mpsm = exact_quantiles(run.cleaned, g, "price_per_sqm", {"median_price_per_sqm": 0.5},
                           "_n2").drop("_n2")
    return base.join(mp, g, "left").join(mpsm, g, "left").select(
        *g, "sales", "mean_price", "median_price", "median_price_per_sqm")


def _not_flagged(run: ResaleRun) -> DataFrame:
    return run.cleaned.where(~F.col("is_anomalous_price"))


def yoy_town_price_change(run: ResaleRun) -> DataFrame:
    med = exact_quantiles(_not_flagged(run), ["town", "year"], "price_per_sqm",
                          {"median_price_per_sqm": 0.5}, "sales")
    prev = med.select("town", (F.col("year") + 1).alias("year"),
                      F.col("median_price_per_sqm").alias("prev_median_price_per_sqm"))
    return med.join(prev, ["town", "year"], "left").select(
        "town", "year", "sales", "median_price_per_sqm", "prev_median_price_per_sqm",
        (F.col("median_price_per_sqm") / F.col("prev_median_price_per_sqm") - 1)
        .alias("yoy_change"))


def rolling_three_month_psm(run: ResaleRun) -> DataFrame:
    monthly = run.cleaned.groupBy("town", "month_date").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price_per_sqm").alias("_s"))
    w = Window.partitionBy("town").orderBy(_month_index(F.col("month_date"))).rangeBetween(-2, 0)
    return monthly.select(
        "town", "month_date", "sales", (F.col("_s") / F.col("sales")).alias("mean_price_per_sqm"),
        F.sum("sales").over(w).cast("bigint").alias("window_sales"),
        (F.sum("_s").over(w) / F.sum("sales").over(w)).alias("rolling_mean_price_per_sqm"))


def repeat_sale_pairs(run: ResaleRun) -> DataFrame:
    monthly = _not_flagged(run).groupBy(*UNIT_COLUMNS, "month_date").agg(
        F.avg("resale_price").alias("month_price"))
    w = Window.partitionBy(*UNIT_COLUMNS).orderBy("month_date")
    paired = monthly.select(
        *UNIT_COLUMNS,
        F.lag("month_date").over(w).alias("month_a"), F.col("month_date").alias("month_b"),
        F.lag("month_price").over(w).alias("price_a"), F.col("month_price").alias("price_b"),
    ).where(F.col("month_a").isNotNull())
    return paired.select(
        *UNIT_COLUMNS, "month_a", "month_b", "price_a", "price_b",
        (_month_index(F.col("month_b")) - _month_index(F.col("month_a"))).cast("int")
        .alias("months_apart"),
        (F.col("price_b") / F.col("price_a") - 1).alias("growth"))


def lease_band_prices(run: ResaleRun) -> DataFrame:
    banded = _not_flagged(run).withColumn(
        "lease_band", (F.floor(F.col("remaining_lease_years") / 10) * 10).cast("bigint"))
    return exact_quantiles(banded, ["year", "flat_type", "lease_band"], "price_per_sqm",
                           {"median_price_per_sqm": 0.5}, "sales")


def storey_band_premium(run: ResaleRun) -> DataFrame:
    rows = _not_flagged(run)
    band = exact_quantiles(rows, ["town", "year", "storey_range"], "price_per_sqm",
                           {"median_price_per_sqm": 0.5}, "sales")
    town = exact_quantiles(rows, ["town", "year"], "price_per_sqm",
                           {"town_median_price_per_sqm": 0.5}, "_n").drop("_n")
    return band.join(town, ["town", "year"], "left").select(
        "town", "year", "storey_range", "sales", "median_price_per_sqm",
        "town_median_price_per_sqm",
        (F.col("median_price_per_sqm") / F.col("town_median_price_per_sqm") - 1).alias("premium"))


def top_streets_per_town(run: ResaleRun, k: int = 5) -> DataFrame:
    per_street = run.cleaned.groupBy("town", "street_name").agg(F.count(F.lit(1)).alias("sales"))
    totals = Window.partitionBy("town")
    ranked = per_street.withColumn("_total", F.sum("sales").over(totals)).withColumn(
        "rank", F.row_number().over(totals.orderBy(F.col("sales").desc(), F.col("street_name"))))
    return ranked.where(F.col("rank") <= k).select(
        "town", F.col("rank").cast("int"), "street_name", "sales",
        (F.col("sales") / F.col("_total")).alias("share"))


def town_volume_share(run: ResaleRun) -> DataFrame:
    per_town = run.cleaned.groupBy("year", "town").agg(F.count(F.lit(1)).alias("sales"))
    w = Window.partitionBy("year")
    return per_town.select(
        "year", "town", "sales", (F.col("sales") / F.sum("sales").over(w)).alias("share"),
        F.rank().over(w.orderBy(F.col("sales").desc())).cast("int").alias("rank"))


def price_band_histogram(run: ResaleRun, width: int = 50000) -> DataFrame:
    band = (F.floor(F.col("resale_price") / width) * width).cast("bigint")
    return run.cleaned.groupBy("year", "flat_type", band.alias("price_band")) \
        .agg(F.count(F.lit(1)).alias("sales"))


def volume_cube(run: ResaleRun) -> DataFrame:
    return run.cleaned.cube("year", "town", "flat_type").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("sales"),
        F.avg("resale_price").alias("mean_price"),
    ).select("level", "year", "town", "flat_type", "sales", "mean_price")


def month_coverage_gaps(run: ResaleRun) -> DataFrame:
    s = run.settings
    sold = run.cleaned.groupBy("town", "flat_type", "month_date").agg(F.lit(True).alias("_sold"))
    pairs = sold.select("town", "flat_type").distinct()
    months = F.sequence(F.lit(s.start_date), F.lit(s.end_date), F.expr("INTERVAL 1 MONTH"))
    grid = pairs.select("town", "flat_type", F.explode(months).alias("month_date"))
    full = grid.join(sold, ["town", "flat_type", "month_date"], "left")
    w = Window.partitionBy("town", "flat_type").orderBy("month_date") \
        .rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("_sold"), F.col("month_date"))).over(w)
    return full.withColumn("_last", last).where(F.col("_sold").isNull()).select(
        "town", "flat_type", "month_date",
        (_month_index(F.col("month_date")) - _month_index(F.col("_last"))).cast("int")
        .alias("months_since_last_sale"))


def approx_town_price_percentiles(run: ResaleRun, accuracy: int = 10000) -> DataFrame:
    return approx_quantiles(run.cleaned, ["town", "year"], "price_per_sqm",
                            {"p10": 0.1, "p50": 0.5, "p90": 0.9}, "sales", accuracy)


def approx_distinct_units(run: ResaleRun, rsd: float = 0.01) -> DataFrame:
    unit = F.xxhash64(*[F.col(c) for c in UNIT_COLUMNS])
    return run.cleaned.groupBy("town", "year").agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct(unit, rsd).cast("bigint").alias("units_approx"))
