"""Price history, guarded loads, report refresh, forecasts and the data dictionary."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import loads, pipeline
from tillroll.plans.guarded import guarded_sales_load
from tillroll.plans.prices import price_history
from tillroll.plans.refresh import refresh_monthly_report
from tillroll.plans.reports import sales_monthly
from tillroll.session import new_workspace
from tillroll.sources.store import adopt_folder
from tillroll.sources.tables import read_staging, read_table, read_warehouse

RUN = datetime(2025, 2, 1)
PRICES = "price_key long, product_key long, valid_from date, valid_to date, unit_cost_aud decimal(10,2), unit_price_aud decimal(10,2)"


def apply_one_by_one(history: list[list], lines: list[tuple]) -> list[list]:
    """The price rules, delivery by delivery."""
    history = [list(r) for r in history]
    for product, when, cost, price in sorted(lines, key=lambda line: line[1]):
        day = when.date()
        current = [r for r in history if r[1] == product and r[3] is None]
        current = max(current, key=lambda r: (r[2], r[0] or 10**9)) if current else None
        if current and (current[4], current[5]) == (cost, price):
            continue
        if current and current[2] >= day:
            current[4:] = [cost, price]
            continue
        if current:
            current[3] = day - timedelta(1)
        history.append([None, product, day, None, cost, price])
    return history


def test_price_history_equals_single_deliveries(spark):
    draw = random.Random(5)
    money = lambda: Decimal(draw.choice(["1.00", "2.00"]))
    start = date(2024, 1, 1)
    history, lines = [], []
    for product in range(60):
        for _ in range(draw.randint(0, 3)):
            since = start + timedelta(draw.randint(0, 12))
            history.append([len(history) + 1, product, since, draw.choice([None, since + timedelta(2)]), money(), money()])
        for when in draw.sample(range(20), draw.randint(0, 5)):
            lines.append((product, datetime(2024, 1, 1) + timedelta(hours=12 * when), money(), money()))
    products = spark.createDataFrame([(p, f"P{p}") for p in range(60)], "product_key long, product_id string")
    accepted = spark.createDataFrame([(f"p{p} ", *rest) for p, *rest in lines],
                                     "product_id string, load_datetime timestamp_ntz, unit_cost_aud decimal(10,2), unit_price_aud decimal(10,2)")
    got = price_history(accepted, products, spark.createDataFrame(history, PRICES))
    rows = [tuple(r) for r in got.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    known = len(history)
    plain = lambda rs: sorted((str(r[0] if r[0] and r[0] <= known else None), *map(str, r[1:])) for r in rs)
    assert plain(rows) == plain(apply_one_by_one(history, lines))
    again = price_history(accepted, products, spark.createDataFrame(rows, PRICES))
    assert sorted(map(str, again.collect())) == sorted(map(str, got.collect()))


def test_guarded_load_refuses_whole_deliveries(spark, small_folder):
    wh = read_warehouse(spark, small_folder)
    staged = read_table(spark, small_folder, "stage_sale")
    lines = loads.load_fact_sales(staged, wh.sale, wh.date, wh.product, wh.store, RUN).extra["lines"]
    good = lines.where("reason is null").select(staged.columns).limit(4).collect()
    days = [datetime(2025, 1, d) for d in (1, 2, 3, 4)]
    line = lambda i, when, **changes: {**good[i].asDict(), "load_datetime": when, **changes}
    rows = [line(0, days[0]), line(0, days[0]), line(1, days[0]),                    # identical lines count once
            line(1, days[1]), line(2, days[1]), line(3, days[1], quantity="two"),    # refused whole
            line(2, days[2]), line(2, days[2], channel="x" * 51), line(3, days[2], channel=None),
            line(2, days[3]), line(0, days[3], sale_id=good[0]["sale_id"].lower() + " ")]
    store = adopt_folder(spark, small_folder, new_workspace(spark, "test-guarded"))
    before = store.read("fact_sales").count()
    got = [tuple(r)[1:] for r in guarded_sales_load(spark, spark.createDataFrame(rows, staged.schema), store, RUN).collect()]
    assert got == [(2, 0, 0, 0, True, 2), (2, 1, 0, 0, False, 0), (3, 1, 2, 1, False, 0), (1, 0, 0, 0, True, 1)]
    after = store.read("fact_sales")
    assert after.count() == before + 3 and after.select("sale_key").distinct().count() == before + 3


def test_refreshed_report_equals_a_new_one(spark, small_folder):
    root = new_workspace(spark, "test-refresh")
    store, path = adopt_folder(spark, small_folder, root), f"{root}/report"
    assert refresh_monthly_report(spark, store.warehouse(), path).where("not changed").count() == 0
    pipeline.full_warehouse_load(spark, read_staging(spark, small_folder), store, RUN)
    changed = refresh_monthly_report(spark, store.warehouse(), path)
    assert changed.where("changed").count() > 0
    want = sales_monthly(store.warehouse())
    stored = spark.read.schema(want.schema).parquet(path).select(want.columns)
    assert stored.exceptAll(want).count() == want.exceptAll(stored).count() == 0
    assert refresh_monthly_report(spark, store.warehouse(), path).where("changed").count() == 0


def test_a_large_month_of_the_report_is_written_by_several_tasks(spark, medium_folder, tmp_path):
    advised = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(advised, "16k")
    try:
        months = refresh_monthly_report(spark, read_warehouse(spark, medium_folder), str(tmp_path / "report")).collect()
    finally:
        spark.conf.unset(advised)
    report = spark.read.parquet(str(tmp_path / "report"))
    assert report.count() == sum(r.report_rows for r in months)
    assert len(report.inputFiles()) > len(months)


@pytest.mark.parametrize("size", ["small_folder", "medium_folder", "odd_folder"])
def test_forecast_is_no_worse_than_last_year(spark, request, size):
    folder = request.getfixturevalue(size)
    rows = jobs.demand_forecast(spark, folder).collect()
    wh = read_warehouse(spark, folder)
    monthly = {tuple(r)[:3]: r[3] for r in wh.sale.join(wh.date, "date_key").join(wh.product, "product_key").groupBy(
        "category", "subcategory", F.trunc("full_date", "month").alias("month")).agg(F.sum("quantity")).collect()}
    tested = [r for r in rows if r.actual_units is not None]
    assert len(tested) * 2 == len(rows) and all(r.forecast_units >= 0 for r in rows)
    assert all(r.actual_units == (monthly.get(tuple(r)[:3]) or 0) for r in tested)
    last_year = [monthly.get((r.category, r.subcategory, r.month.replace(year=r.month.year - 1))) or 0 for r in tested]
    assert sum(abs(r.forecast_units - r.actual_units) for r in tested) <= sum(
        abs(n - r.actual_units) for n, r in zip(last_year, tested, strict=True))


def test_data_dictionary_describes_values(spark, odd_folder):
    found = {(r.table_name, r.column_name): r for r in jobs.data_dictionary(spark, odd_folder).collect()}
    assert all(r.description and r.distinct_count <= r.row_count - r.null_count for r in found.values())
    for table, column in [("wh_sale", "revenue_aud"), ("wh_store", "store_name"), ("check_log", "run_datetime")]:
        values = [r[0] for r in read_table(spark, odd_folder, table).select(column).collect()]
        held, got = [v for v in values if v is not None], found[table, column]
        assert (got.row_count, got.null_count, got.distinct_count) == (len(values), len(values) - len(held), len(set(held)))
        assert (got.min_value, got.max_value) == (str(min(held)), str(max(held)))


def test_period_reads_only_its_months(spark, small_folder):
    plan = jobs.sales_for_period(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):].split("]")[0]
    assert "202311" in filters and "202402" in filters and "202403" not in filters
    assert jobs.sales_for_period(spark, small_folder, date(2024, 2, 1), date(2024, 1, 1)).count() == 0
