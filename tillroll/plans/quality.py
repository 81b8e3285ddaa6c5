"""The ten data-quality checks, the check log and the log reports.

Each check yields one row ``(check_name, table_name, check_type, status,
records_checked, records_failed, details)``.  Row rules on the fact are fused
into a single aggregate over one scan; reference checks aggregate the fact by
key first (map-side partial counts, so only distinct keys are shuffled) and
then anti-join the small key sets; the duplicate check counts sale ids held by
two or more rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.decimals import round_ratio
from tillroll.functions.parse import ntz_micros, time_literal
from tillroll.operators.joins import BROADCAST_MAX_ROWS, has_at_most
from tillroll.sources.tables import Warehouse

FACT = "dw.fact_sales"
RESULT_COLUMNS = ["check_name", "table_name", "check_type", "status", "records_checked",
                  "records_failed", "details"]


@dataclass(frozen=True)
class RowRule:
    """A check that counts the rows of one table matching a predicate."""

    name: str
    table: str
    check_type: str
    failing: Column
    severity: str = "FAIL"


def fact_row_rules() -> list[RowRule]:
    """Row rules over the sales fact, in log order."""
    critical = ["sale_id", "date_key", "product_key", "store_key", "revenue_aud", "quantity"]
    return [
        RowRule("NULL check on critical columns", FACT, "NULL_CHECK",
                reduce(lambda a, b: a | b, [F.col(c).isNull() for c in critical])),
        RowRule("Negative revenue check", FACT, "BUSINESS_RULE", F.col("revenue_aud") < 0),
        RowRule("Zero/negative quantity check", FACT, "BUSINESS_RULE", F.col("quantity") <= 0),
        RowRule("Discount % range check", FACT, "BUSINESS_RULE",
                (F.col("discount_pct") < 0) | (F.col("discount_pct") > 100)),
    ]


def _status(failed: Column, severity: str = "FAIL") -> Column:
    return F.when(failed == 0, F.lit("PASS")).otherwise(F.lit(severity))


def _result(df: DataFrame, name: str, table: str, check_type: str, checked: Column,
            failed: Column, severity: str = "FAIL", details: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
        F.lit(check_type).alias("check_type"), _status(failed, severity).alias("status"),
        checked.cast("long").alias("records_checked"), failed.cast("long").alias("records_failed"),
        (details if details is not None else F.lit(None).cast("string")).alias("details"))


def row_rule_results(table: DataFrame, rules: list[RowRule], first_order: int = 1) -> DataFrame:
    """Evaluate several row rules over one table in a single aggregate, one row per rule.

    ``_order`` numbers the rules from ``first_order`` in the given order.
    """
    counts = table.agg(F.count(F.lit(1)).alias("_n"),
                       *[F.count_if(F.coalesce(r.failing, F.lit(False))).alias(f"_f{i}")
                         for i, r in enumerate(rules)])
    structs = [F.struct(
        F.lit(r.name).alias("check_name"), F.lit(r.table).alias("table_name"),
        F.lit(r.check_type).alias("check_type"),
        _status(F.col(f"_f{i}"), r.severity).alias("status"),
        F.col("_n").cast("long").alias("records_checked"),
        F.col(f"_f{i}").cast("long").alias("records_failed"),
        F.lit(None).cast("string").alias("details"),
        F.lit(first_order + i).alias("_order")) for i, r in enumerate(rules)]
    return counts.select(F.inline(F.array(*structs)))


def orphan_count(fact: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """One row ``_orphans``: fact rows whose key matches no parent row (null keys count)."""
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    parent_keys = parent.select(key).distinct()
    return per_key.join(parent_keys, key, "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_orphans"))


def _single(df: DataFrame) -> DataFrame:
    return df.select(*RESULT_COLUMNS)


def dq_null_critical(wh: Warehouse) -> DataFrame:
    return _single(row_rule_results(wh.sale, fact_row_rules()[:1]))


def dq_negative_revenue(wh: Warehouse) -> DataFrame:
    return _single(row_rule_results(wh.sale, fact_row_rules()[1:2]))


def dq_quantity(wh: Warehouse) -> DataFrame:
    return _single(row_rule_results(wh.sale, fact_row_rules()[2:3]))


def dq_discount_range(wh: Warehouse) -> DataFrame:
    return _single(row_rule_results(wh.sale, fact_row_rules()[3:4]))


def _fact_rows(wh: Warehouse) -> Column:
    """Row count of the fact as a scalar subquery."""
    return wh.sale.agg(F.count(F.lit(1))).scalar()


def dq_duplicate_sale_id(wh: Warehouse) -> DataFrame:
    """Distinct non-null sale ids held by two or more fact rows (keys, not surplus rows)."""
    dups = (wh.sale.where(F.col("sale_id").isNotNull()).groupBy("sale_id")
            .agg(F.count(F.lit(1)).alias("_c")).where("_c > 1")
            .agg(F.count(F.lit(1)).alias("_dups")))
    return _result(dups, "Duplicate sale_id check", FACT, "DUPLICATE", _fact_rows(wh),
                   F.col("_dups"))


def dq_orphan_date(wh: Warehouse) -> DataFrame:
    return _result(orphan_count(wh.sale, "date_key", wh.date), "Orphan date_key check", FACT,
                   "REF_INTEGRITY", _fact_rows(wh), F.col("_orphans"))


def dq_orphan_product(wh: Warehouse) -> DataFrame:
    return _result(orphan_count(wh.sale, "product_key", wh.product), "Orphan product_key check",
                   FACT, "REF_INTEGRITY", _fact_rows(wh), F.col("_orphans"))


def dq_cost_below_price(wh: Warehouse) -> DataFrame:
    """Products whose unit cost is not below unit price; a warning, not a failure."""
    rule = RowRule("Cost < Price check", "dw.dim_product", "BUSINESS_RULE",
                   F.col("unit_cost_aud") >= F.col("unit_price_aud"), severity="WARN")
    return _single(row_rule_results(wh.product, [rule]))


def dq_date_completeness(wh: Warehouse) -> DataFrame:
    """Calendar rows against the days between its first and last date."""
    stats = wh.date.agg(F.min("full_date").alias("_lo"), F.max("full_date").alias("_hi"),
                        F.count(F.lit(1)).alias("_rows"))
    expected = (F.datediff("_hi", "_lo") + 1).cast("long")
    found = F.when(expected.isNotNull(), F.col("_rows"))
    details = F.concat(F.lit("Expected "), expected.cast("string"), F.lit(" days, found "),
                       found.cast("string"))
    return _result(stats, "Date dimension completeness", "dw.dim_date", "ROW_COUNT", expected,
                   expected - found, details=details)


def dq_reliability_range(wh: Warehouse) -> DataFrame:
    rule = RowRule("Supplier reliability score range", "dw.dim_supplier", "BUSINESS_RULE",
                   (F.col("reliability_score") < 0) | (F.col("reliability_score") > 1))
    return _single(row_rule_results(wh.supplier, [rule]))


def run_checks(wh: Warehouse) -> DataFrame:
    """All ten checks, in log order (``_order`` 1 to 10), as one ten-row DataFrame.

    The fact is read twice: once for the duplicate-id count and once for every
    other fact check.  When the calendar and product key sets are proven small
    they are broadcast with a marker column, so the orphan checks become two more
    row rules of the same single aggregate; otherwise the orphan checks aggregate
    the fact by key first and anti-join the keys.
    """
    date_keys = wh.date.select("date_key").distinct()
    product_keys = wh.product.select("product_key").distinct()
    rules = fact_row_rules()
    if has_at_most(date_keys, BROADCAST_MAX_ROWS) and has_at_most(product_keys,
                                                                  BROADCAST_MAX_ROWS):
        marked = (wh.sale
                  .join(F.broadcast(date_keys.withColumn("_has_date", F.lit(True))), "date_key",
                        "left")
                  .join(F.broadcast(product_keys.withColumn("_has_product", F.lit(True))),
                        "product_key", "left"))
        orphan_rules = [
            RowRule("Orphan date_key check", FACT, "REF_INTEGRITY", F.col("_has_date").isNull()),
            RowRule("Orphan product_key check", FACT, "REF_INTEGRITY",
                    F.col("_has_product").isNull())]
        # Log positions of NULL, negative, quantity, discount, orphan date, orphan product.
        positions = [1, 5, 6, 7, 3, 4]
        fused = row_rule_results(marked, rules + orphan_rules)
        others = [(dq_duplicate_sale_id(wh), 2)]
    else:
        positions = [1, 5, 6, 7]
        fused = row_rule_results(wh.sale, rules)
        others = [(dq_duplicate_sale_id(wh), 2), (dq_orphan_date(wh), 3),
                  (dq_orphan_product(wh), 4)]
    position = F.element_at(F.array(*[F.lit(p) for p in positions]), F.col("_order"))
    fused = fused.withColumn("_order", position)
    others += [(dq_cost_below_price(wh), 8), (dq_date_completeness(wh), 9),
               (dq_reliability_range(wh), 10)]
    parts = [fused] + [df.withColumn("_order", F.lit(o)) for df, o in others]
    return reduce(DataFrame.unionByName, parts)


def log_rows(results: DataFrame, log: DataFrame, run_ts: datetime) -> DataFrame:
    """Stamp check results for the log: new log ids above the log's maximum, one run time."""
    top = log.agg(F.coalesce(F.max("log_id"), F.lit(0)).cast("long")).scalar()
    return (results
            .select((top + F.col("_order")).cast("long").alias("log_id"),
                    *RESULT_COLUMNS,
                    time_literal(run_ts).alias("run_datetime")))


def run_and_log(spark: SparkSession, wh: Warehouse, log: DataFrame, log_path: str,
                run_ts: datetime) -> DataFrame:
    """Run the ten checks and append them to the log at ``log_path`` in one write.

    A failing check does not stop the run.  Returns the ten rows as written.
    """
    rows = log_rows(run_checks(wh), log, run_ts)
    written = rows.coalesce(1)
    written.write.mode("append").parquet(log_path)
    return (spark.read.parquet(log_path)
            .where(F.col("run_datetime") == time_literal(run_ts)))


def dq_summary(log: DataFrame, window_seconds: int = 10) -> DataFrame:
    """PASS, FAIL and WARN counts among log rows in the last ``window_seconds`` of the log."""
    latest = log.agg(F.max("run_datetime")).scalar()
    since = latest - F.make_interval(secs=F.lit(window_seconds))
    recent = log.select("run_datetime", "status").where(F.col("run_datetime") >= since)
    return recent.agg(
        F.count_if(F.col("status") == "PASS").cast("long").alias("passed"),
        F.count_if(F.col("status") == "FAIL").cast("long").alias("failed"),
        F.count_if(F.col("status") == "WARN").cast("long").alias("warned"),
        F.count(F.lit(1)).cast("long").alias("checks"))


def failure_pct(failed: Column, checked: Column) -> Column:
    """round(failed / checked * 100, 2) as decimal(5,2) when checked > 0, else 0."""
    value = round_ratio(failed, checked, num_scale=0, den_scale=0, multiplier=100,
                        out_type=T.DecimalType(38, 2)).try_cast(T.DecimalType(5, 2))
    return F.when(checked > 0, F.coalesce(value, F.lit(0))).otherwise(F.lit(0)).cast(
        T.DecimalType(5, 2))


def dq_latest_results(log: DataFrame) -> DataFrame:
    """Log rows stamped with the latest run time, with the failure percentage."""
    latest = log.agg(F.max("run_datetime")).scalar()
    rows = log.where(F.col("run_datetime") == latest)
    return rows.select(
        "check_name", "table_name", "check_type", "status",
        F.col("records_checked").cast("long").alias("records_checked"),
        F.col("records_failed").cast("long").alias("records_failed"),
        failure_pct(F.col("records_failed"), F.col("records_checked")).alias("failure_pct"),
        "details", "run_datetime").orderBy(F.col("status").desc())


def dq_pass_rate(log: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Share of checks passing and records failed per check run.

    Runs are sessions of log rows: a row more than ``gap_seconds`` after the previous
    distinct timestamp starts a new run.  The log is first reduced to one row per
    timestamp; the gap test looks back within fixed time buckets of ``gap_seconds``
    (the previous timestamp is in the same or the previous bucket, or else the gap is
    larger), and run starts are carried forward over the small table of buckets.
    """
    width = gap_seconds * 1_000_000
    stamps = log.groupBy("run_datetime").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("status") == "PASS").alias("_passed"),
        F.sum("records_failed").alias("_failed"))
    stamps = (stamps.withColumn("_us", ntz_micros("run_datetime"))
              .withColumn("_bucket", F.floor(F.col("_us") / width)))
    bucket_last = stamps.groupBy("_bucket").agg(F.max("_us").alias("_prev_bucket_last")) \
        .withColumn("_bucket", F.col("_bucket") + 1)
    in_bucket = Window.partitionBy("_bucket").orderBy("_us")
    prev = F.coalesce(F.lag("_us").over(in_bucket), F.col("_prev_bucket_last"))
    marked = stamps.join(bucket_last, "_bucket", "left").withColumn(
        "_start", F.when(prev.isNull() | (F.col("_us") - prev > width), F.col("_us")))
    # Latest run start at or before each timestamp: within its bucket, else carried
    # from the last start of earlier buckets (one row per bucket).
    running = Window.partitionBy("_bucket").orderBy("_us").rowsBetween(
        Window.unboundedPreceding, 0)
    marked = marked.withColumn("_start_in_bucket", F.max("_start").over(running))
    per_bucket = marked.groupBy("_bucket").agg(F.max("_start").alias("_b_start"))
    carried = per_bucket.select(
        "_bucket",
        F.max("_b_start").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)).alias("_carry"))
    runs = marked.join(carried, "_bucket").withColumn(
        "_run", F.coalesce("_start_in_bucket", "_carry"))
    per_run = runs.groupBy("_run").agg(
        F.min("run_datetime").alias("run_start"),
        F.sum("_rows").cast("long").alias("checks"),
        F.sum("_passed").cast("long").alias("passed"),
        F.coalesce(F.sum("_failed"), F.lit(0)).cast("long").alias("records_failed"))
    return per_run.select(
        "run_start", "checks", "passed",
        round_ratio(F.col("passed"), F.col("checks"), num_scale=0, den_scale=0, multiplier=100,
                    out_type=T.DecimalType(5, 2)).alias("pass_rate_pct"),
        "records_failed")


def dq_orphan_store(wh: Warehouse) -> DataFrame:
    """Fact rows whose store_key has no store row (null keys count).

    Not one of the ten logged checks: the standard suite has no store check, so this
    runs on its own.
    """
    return _result(orphan_count(wh.sale, "store_key", wh.store), "Orphan store_key check",
                   FACT, "REF_INTEGRITY", _fact_rows(wh), F.col("_orphans"))
