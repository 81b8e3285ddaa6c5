"""Data-quality checks and check-log reports on hand-built tables (made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import quality
from tillroll.sources.tables import Warehouse


def fact(spark, rows):
    base = (0, "S", 20250101, 1, 1, "Online", 1, Decimal("1"), Decimal("0"), Decimal("1"),
            Decimal("1"), Decimal("1"), Decimal("0"), Decimal("0"), "Card", None)
    out = []
    for i, changes in enumerate(rows):
        row = list(base)
        row[0] = i + 1
        for idx, value in changes.items():
            row[idx] = value
        out.append(tuple(row))
    return spark.createDataFrame(out, schemas.nullable(schemas.FACT_SALES))


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_duplicates_count_keys_not_rows(spark):
    sale = fact(spark, [{1: "A"}, {1: "A"}, {1: "A"}, {1: "B"}, {1: None}, {1: None}])
    wh = Warehouse(empty(spark, schemas.nullable(schemas.DIM_DATE)), empty(spark, schemas.nullable(schemas.DIM_SUPPLIER)),
                   empty(spark, schemas.nullable(schemas.DIM_PRODUCT)), empty(spark, schemas.nullable(schemas.DIM_STORE)), sale)
    row = quality.dq_duplicate_sale_id(wh).first()
    assert (row.records_checked, row.records_failed, row.status) == (6, 1, "FAIL")


def test_empty_calendar_fails_with_null_counts(spark):
    wh = Warehouse(empty(spark, schemas.nullable(schemas.DIM_DATE)), empty(spark, schemas.nullable(schemas.DIM_SUPPLIER)),
                   empty(spark, schemas.nullable(schemas.DIM_PRODUCT)), empty(spark, schemas.nullable(schemas.DIM_STORE)),
                   fact(spark, []))
    row = quality.dq_date_completeness(wh).first()
    assert (row.status, row.records_checked, row.records_failed, row.details) == (
        "FAIL", None, None, None)


def test_missing_day_and_row_rules(spark):
    days = [(20250101 + i, date(2025, 1, 1) + timedelta(days=i), 1, 1, "January", "Q1", 2025,
             "FY2024/25", 1, "Monday", False, False, False, "Summer") for i in (0, 1, 3)]
    calendar = spark.createDataFrame(days, schemas.nullable(schemas.DIM_DATE))
    sale = fact(spark, [{10: Decimal("-1")}, {6: 0}, {6: None}, {8: Decimal("100")},
                        {8: Decimal("100.01")}, {2: 20250105}, {3: None}])
    wh = Warehouse(calendar, empty(spark, schemas.nullable(schemas.DIM_SUPPLIER)),
                   empty(spark, schemas.nullable(schemas.DIM_PRODUCT)), empty(spark, schemas.nullable(schemas.DIM_STORE)), sale)
    results = {r.check_name: r for r in quality.run_checks(wh).collect()}
    assert len(results) == 10
    assert results["Date dimension completeness"].details == "Expected 4 days, found 3"
    assert results["Date dimension completeness"].records_failed == 1
    assert results["Negative revenue check"].records_failed == 1
    assert results["Zero/negative quantity check"].records_failed == 1
    assert results["Discount % range check"].records_failed == 1
    assert results["NULL check on critical columns"].records_failed == 2
    assert results["Orphan date_key check"].records_failed == 1
    assert results["Orphan product_key check"].records_failed == 7
    assert results["Cost < Price check"].status == "PASS"
    orders = sorted(r["_order"] for r in quality.run_checks(wh).collect())
    assert orders == list(range(1, 11))


def log_rows(spark, stamps):
    rows = [(i + 1, f"check {i % 3}", "dw.fact_sales", "BUSINESS_RULE", status, 10, failed,
             None, ts) for i, (ts, status, failed) in enumerate(stamps)]
    return spark.createDataFrame(rows, schemas.nullable(schemas.CHECK_LOG))


def test_latest_results_and_summary(spark):
    t0 = datetime(2025, 1, 1, 12, 0, 0)
    log = log_rows(spark, [(t0, "PASS", 0), (t0, "FAIL", 3), (t0 + timedelta(seconds=1), "WARN", 1),
                           (t0 + timedelta(seconds=1), "PASS", None)])
    latest = quality.dq_latest_results(log).collect()
    assert [r.status for r in latest] == ["WARN", "PASS"]
    assert [r.failure_pct for r in latest] == [Decimal("10.00"), Decimal("0.00")]
    summary = quality.dq_summary(log).first()
    assert (summary.passed, summary.failed, summary.warned, summary.checks) == (2, 1, 1, 4)
    empty_summary = quality.dq_summary(log.limit(0)).first()
    assert tuple(empty_summary) == (0, 0, 0, 0)


def test_pass_rate_sessions(spark):
    t0 = datetime(2025, 1, 1, 12, 0, 0)
    # One long run with rows 50 seconds apart over several minutes, then a gap of 61 s.
    chain = [(t0 + timedelta(seconds=50 * i), "PASS", 0) for i in range(8)]
    later = chain[-1][0] + timedelta(seconds=61)
    stamps = chain + [(later, "FAIL", 2), (later, "PASS", None),
                      (later + timedelta(seconds=60), "PASS", 1)]
    got = {r.run_start: r for r in quality.dq_pass_rate(log_rows(spark, stamps)).collect()}
    assert sorted(got) == [t0, later]
    assert (got[t0].checks, got[t0].passed, got[t0].pass_rate_pct) == (8, 8, Decimal("100.00"))
    assert (got[later].checks, got[later].passed, got[later].records_failed) == (3, 2, 3)
    assert got[later].pass_rate_pct == Decimal("66.67")


def test_run_and_log_appends_ten_rows(spark, tmp_path):
    sale = fact(spark, [{}, {}])
    wh = Warehouse(empty(spark, schemas.nullable(schemas.DIM_DATE)), empty(spark, schemas.nullable(schemas.DIM_SUPPLIER)),
                   empty(spark, schemas.nullable(schemas.DIM_PRODUCT)), empty(spark, schemas.nullable(schemas.DIM_STORE)), sale)
    old = log_rows(spark, [(datetime(2024, 1, 1), "PASS", 0)] * 3)
    ts = datetime(2025, 3, 1, 8, 0, 0)
    rows = quality.run_and_log(spark, wh, old, str(tmp_path / "log"), ts).collect()
    assert len(rows) == 10
    assert sorted(r.log_id for r in rows) == list(range(4, 14))
    assert {r.run_datetime for r in rows} == {ts}
    assert spark.read.parquet(str(tmp_path / "log")).where(F.col("log_id") > 3).count() == 10


def test_check_paths_agree(spark, small_folder, monkeypatch):
    from tillroll.sources.tables import read_warehouse

    wh = read_warehouse(spark, small_folder)
    fused = sorted(tuple(r) for r in quality.run_checks(wh).collect())
    monkeypatch.setattr(quality, "BROADCAST_MAX_ROWS", 0)
    separate = sorted(tuple(r) for r in quality.run_checks(wh).collect())
    assert fused == separate
