"""Reports and indicators against values worked out by hand (all rows are made up for the tests)."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tillroll import schemas
from tillroll.plans import admin, cleansing, kpis, loads, reports
from tillroll.sources.tables import Warehouse, read_warehouse

D1, D2 = datetime(2025, 1, 5, 2, 0), datetime(2025, 1, 12, 2, 0)


def table(spark, schema, rows):
    """Rows given as dicts; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schemas.nullable(schema))


def calendar_day(key):
    day = date(key // 10000, key // 100 % 100, key % 100)
    start = day.year if day.month > 6 else day.year - 1
    return {"date_key": key, "full_date": day, "day": day.day, "month": day.month, "month_name": day.strftime("%B"),
            "year": day.year, "financial_year": f"FY{start}/{(start + 1) % 100:02}", "is_weekend": False,
            "is_public_holiday": False, "is_eofy_month": day.month == 6}


def sale(key, revenue, product=1, store=1, channel="Online", cost=0):
    return {"date_key": key, "revenue_aud": Decimal(revenue), "product_key": product, "store_key": store,
            "channel": channel, "cost_aud": Decimal(cost), "quantity": 1}


@pytest.fixture
def warehouse(spark):
    def build(sales, days=None):
        days = sorted({s["date_key"] for s in sales}) if days is None else days
        return Warehouse(
            table(spark, schemas.DIM_DATE, [calendar_day(d) for d in days]),
            table(spark, schemas.DIM_SUPPLIER, [
                {"supplier_id": "SUP1", "country": "Chile", "reliability_score": Decimal("0.90")},
                {"supplier_id": "SUP2", "country": "Chile", "reliability_score": Decimal("0.50")},
                {"supplier_id": "SUP3", "country": "Peru"}]),
            table(spark, schemas.DIM_PRODUCT, [
                {"product_key": n, "product_id": f"PRD{n}", "category": c, "supplier_id": f"SUP{n}"}
                for n, c in ((1, "Food"), (2, "Toys"), (3, "Food"))]),
            table(spark, schemas.DIM_STORE, [
                {"store_key": 1, "store_id": "STR1", "state": "NSW", "floor_area_sqm": 40},
                {"store_key": 2, "store_id": "STR2", "state": "VIC", "floor_area_sqm": 0},
                {"store_key": 3, "store_id": "STR3", "state": "NSW", "floor_area_sqm": 60}]),
            table(spark, schemas.FACT_SALES, [{"sale_key": i, "sale_id": f"S{i}"} | s for i, s in enumerate(sales)]))
    return build


def test_rolling_revenue_covers_thirty_days(warehouse):
    wh = warehouse([sale(20240101, 10), sale(20240130, 5), sale(20240131, 1)], [20240101, 20240130, 20240131, 20240215])
    got = {r.date_key: (r.daily_revenue, r.rolling_30d_revenue) for r in kpis.rolling_30d_revenue(wh).collect()}
    assert got == {20240101: (10, 10), 20240130: (5, 15), 20240131: (1, 6), 20240215: (0, 6)}


def test_monthly_sales_are_grouped_without_their_attributes(spark, warehouse, capsys):
    """Products 1 and 3 share all attributes, as do stores 1 and 3; brands and cities are null."""
    report = reports.sales_monthly(warehouse([sale(20240105, 10), sale(20240120, 5, product=3, store=3), sale(20240105, 2, product=2),
                                              sale(20240205, 1), sale(20240105, 4, store=2)]))
    got = {(r.month, r.state, r.category): (r.transaction_count, r.total_revenue_aud) for r in report.collect()}
    assert got == {(1, "NSW", "Food"): (2, 15), (1, "NSW", "Toys"): (1, 2), (2, "NSW", "Food"): (1, 1), (1, "VIC", "Food"): (1, 4)}
    capsys.readouterr()
    report.explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line and "payment_method" in line]
    assert dealt and not any("month_name" in line or "category" in line for line in dealt)


def test_june_is_compared_with_the_june_before(warehouse):
    wh = warehouse([sale(20230605, 150), sale(20230630, 50), sale(20230501, 999), sale(20240603, 250)])
    got = {r.financial_year: tuple(r)[1:] for r in kpis.eofy_vs_prior_year(wh).collect()}
    assert got == {"FY2022/23": (200, None, None, None), "FY2023/24": (250, 200, 50, 25)}


def test_supplier_risk_is_weighted_by_cost(warehouse):
    wh = warehouse([sale(20240105, 1, product=1, cost=100), sale(20240105, 1, product=2, cost=300),
                    sale(20240105, 1, product=3, cost=900)])
    got = {(r.country, r.is_total): (r.suppliers, r.total_cost_aud, r.weighted_risk)
           for r in kpis.weighted_supplier_risk(wh).collect()}
    # (100 * 0.1 + 300 * 0.5) / 400; the supplier without a score is left out.
    assert got == {("Chile", False): (2, 400, Decimal("0.4")), (None, True): (2, 400, Decimal("0.4"))}


def test_floor_area_counts_once_and_idle_stores_too(warehouse):
    wh = warehouse([sale(20240105, 150), sale(20240106, 50), sale(20240106, 7, store=2)])
    got = {r.state: (r.stores, r.revenue, r.revenue_per_sqm) for r in kpis.revenue_per_sqm_by_state(wh).collect()}
    assert got == {"NSW": (2, 200, 2), "VIC": (1, 7, None)}


def test_store_performance_keeps_idle_stores(warehouse):
    wh = warehouse([sale(20240105, 150), sale(20240106, 50), sale(20240701, 80), sale(20240106, 7, store=2)])
    got = {(r.store_id, r.financial_year): (r.total_transactions, r.total_revenue_aud, r.revenue_per_sqm, r.avg_transaction_value)
           for r in reports.store_performance(wh).collect()}
    assert got == {("STR1", "FY2023/24"): (2, 200, 5, 100), ("STR1", "FY2024/25"): (1, 80, 2, 80),
                   ("STR2", "FY2023/24"): (1, 7, None, 7), ("STR3", None): (0, None, None, None)}


def test_revenue_against_the_same_month_a_year_earlier(warehouse):
    wh = warehouse([sale(20230301, 60), sale(20230302, 40), sale(20240304, 150), sale(20240401, 5), sale(20240304, 9, store=2)])
    got = {(r.year, r.month, r.state): (r.current_revenue, r.prior_year_revenue, r.revenue_variance, r.revenue_growth_pct)
           for r in reports.sales_yoy(wh).collect()}
    assert got == {(2023, 3, "NSW"): (100, None, None, None), (2024, 3, "NSW"): (150, 100, 50, 50),
                   (2024, 4, "NSW"): (5, None, None, None), (2024, 3, "VIC"): (9, None, None, None)}


def test_moving_averages_over_rows_and_over_months(warehouse):
    wh = warehouse([sale(20240102, 10), sale(20240201, 20), sale(20240301, 30), sale(20240501, 40)])
    by_row = {r.month: r.rolling_3m_avg_revenue for r in reports.seasonality(wh).collect()}
    by_month = {r.month: r.rolling_3m_avg_revenue for r in reports.seasonality_true_3m(wh).collect()}
    assert by_row == {1: 10, 2: 15, 3: 20, 5: 30}
    assert by_month == {1: 10, 2: 15, 3: 20, 5: 35}


def test_products_of_equal_revenue_share_a_rank(warehouse):
    wh = warehouse([sale(20240102, 10, product=1), sale(20240102, 10, product=2), sale(20240102, 4, product=3)])
    got = {r.product_id: (r.revenue_rank, r.total_transactions) for r in reports.product_performance(wh).collect()}
    assert got == {"PRD1": (1, 1), "PRD2": (1, 1), "PRD3": (2, 1)}


def test_channel_spellings_fold_into_one(warehouse):
    wh = warehouse([sale(20240102, 50, channel="online"), sale(20240103, 25, channel="ONLINE "),
                    sale(20240103, 25, channel="In Store")])
    got = {r.channel: (r.revenue_aud, r.sales, r.revenue_share_pct) for r in kpis.channel_revenue_share(wh).collect()}
    assert got == {"Online": (75, 2, 75), "In-Store": (25, 1, 25)}


def staged(spark, name, rows):
    return table(spark, schemas.STAGING[name], [{"load_datetime": D1} | r for r in rows])


def test_late_lines_are_over_thirty_days_old(spark):
    lines = staged(spark, "fact_sales", [{"date_id": d, "load_datetime": D2} for d in ("20241213", "20241212", "2024-12-01", "20241332", None)])
    row = cleansing.late_arrivals(lines).first()
    assert (row.dated_lines, row.late_lines, row.oldest_sale_date) == (2, 1, date(2024, 12, 12))


def test_latest_delivery_of_a_sale_stays(spark):
    lines = staged(spark, "fact_sales", [
        {"sale_id": "A", "quantity": "1"}, {"sale_id": "A ", "quantity": "2", "load_datetime": D2},
        {"sale_id": "B", "quantity": "9"}, {"sale_id": "B", "quantity": "3"}, {"sale_id": ""}, {"sale_id": None}])
    got = {(r.sale_id, r.quantity, r.load_datetime, r.lines) for r in admin.dedupe_staging(lines).collect()}
    assert got == {("A ", "2", D2, 2), ("B", "3", D1, 2)}


def test_new_products_get_the_next_keys(spark, warehouse):
    lines = staged(spark, "dim_product", [{"product_id": p} for p in ("prd2 ", "prd9", "PRD9 ", "PRD7", None)])
    got = {(r.product_id, r.product_key, r.is_new) for r in admin.surrogate_keys(lines, warehouse([]).product).collect()}
    assert got == {("PRD1", 1, False), ("PRD2", 2, False), ("PRD3", 3, False), ("PRD7", 4, True), ("PRD9", 5, True)}


def test_keys_match_in_any_case(spark, warehouse):
    wh = warehouse([])
    lines = staged(spark, "fact_sales", [{"product_id": "prd1 ", "store_id": "Str2"}] * 2 + [{"product_id": "PRD8", "store_id": None}])
    got = {tuple(r) for r in cleansing.collated_key_match(lines, wh.product, wh.store).collect()}
    assert got == {("prd1 ", "Str2", 1, 2, 2), ("PRD8", None, None, None, 1)}


def test_store_upsert_changes_name_area_and_flag_only(spark, warehouse):
    lines = staged(spark, "dim_store", [
        {"store_id": "str1 ", "store_name": "New", "state": "QLD", "floor_area_sqm": "55", "is_active": "N"},
        {"store_id": "STR4", "store_name": "Fourth", "state": "WA ", "floor_area_sqm": "big", "is_active": "y"},
        {"store_id": None, "store_name": "No key"}, {"store_id": None, "store_name": "No key either"}])
    result = loads.load_dim_store(lines, warehouse([]).store, D2)
    got = {r.store_key: (r.store_id, r.store_name, r.state, r.floor_area_sqm, r.is_active) for r in result.table.collect()}
    assert got[1] == ("STR1", "New", "NSW", 55, False)
    assert got[4] == ("STR4", "Fourth", "WA", None, True)
    assert len(got) == 4
    assert [r.reason for r in result.rejects.collect()] == ["missing_key"] * 2


def test_rank_of_a_view_equals_that_of_the_report(spark, small_folder):
    """The view numbers totals lazily, the report in ranges."""
    wh = read_warehouse(spark, small_folder)
    columns = ["product_id", "total_revenue_aud", "revenue_rank"]
    view = {tuple(r) for r in reports.product_performance(wh, materialize=False).select(*columns).collect()}
    assert view == {tuple(r) for r in reports.product_performance(wh).select(*columns).collect()}


def test_measures_combine_before_they_are_shuffled(spark, small_folder):
    """Only ids and group keys move for every sale."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        reports.store_performance(read_warehouse(spark, small_folder)).explain("formatted")
    for exchange in re.findall(r"Exchange\nInput \[\d+\]: (.*)", text.getvalue()):
        assert not ("sale_id" in exchange and "revenue" in exchange), exchange
