"""Load rules on small hand-built deliveries (all rows here are made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import loads

D1 = datetime(2025, 1, 5, 2, 0)
D2 = datetime(2025, 1, 12, 2, 0)
RUN = datetime(2025, 2, 1)


def staged(spark, table, rows):
    cols = schemas.STAGE_COLUMNS[table]
    full = [tuple(r.get(c) for c in cols) + (r["load_datetime"],) for r in rows]
    return spark.createDataFrame(full, schemas.STAGING[table])


def suppliers(spark):
    rows = [(1, "SUP001", "Old Name", "Vietnam", "Packaging", 20, Decimal("0.90"),
             date(2020, 1, 1), 30, True, datetime(2021, 1, 1)),
            (2, "SUP002", "Second", "India", "Steel", 40, Decimal("0.80"), None, 45, False,
             datetime(2021, 1, 1))]
    return spark.createDataFrame(rows, schemas.nullable(schemas.DIM_SUPPLIER))


def supplier_line(sid, name, country="Chile", score="0.97", flag="Y", when=D1, lead="10"):
    return {"supplier_id": sid, "supplier_name": name, "country": country, "category": "Food",
            "lead_time_days": lead, "reliability_score": score, "contract_start": "2024-01-01",
            "payment_terms_days": "30", "is_preferred": flag, "load_datetime": when}


def test_supplier_upsert_rules(spark):
    lines = [
        # Known key, lower-case with a trailing space: country stays, null score overwrites.
        supplier_line("sup001 ", "New Name", country="Chile", score=None, flag="y"),
        # Same line twice counts once.
        supplier_line("SUP003", "Third", lead="three weeks"),
        supplier_line("SUP003", "Third", lead="three weeks"),
        # Two different lines for one key in one delivery: both rejected.
        supplier_line("SUP002", "Two A"), supplier_line("SUP002", "Two B"),
        # A later delivery updates a supplier inserted by the first one.
        supplier_line("SUP003", "Third Renamed", country="Peru", score="1.20", flag="N", when=D2),
        supplier_line(None, "No key"),
    ]
    result = loads.load_dim_supplier(staged(spark, "dim_supplier", lines), suppliers(spark), RUN)
    out = {r["supplier_id"]: r for r in result.table.collect()}
    assert out["SUP001"]["supplier_key"] == 1
    assert out["SUP001"]["supplier_name"] == "New Name"
    assert out["SUP001"]["country"] == "Vietnam"
    assert out["SUP001"]["reliability_score"] is None
    assert out["SUP001"]["is_preferred"] is True
    assert out["SUP002"]["supplier_name"] == "Second"
    third = out["SUP003"]
    assert third["supplier_key"] == 3
    assert (third["supplier_name"], third["country"], third["lead_time_days"]) == (
        "Third Renamed", "Chile", None)
    assert third["reliability_score"] == Decimal("1.20") and third["is_preferred"] is False
    assert third["dw_insert_datetime"] == RUN
    reasons = sorted((r["supplier_id"] or "", r["reason"], r["line_count"])
                     for r in result.rejects.collect())
    assert reasons == [("", "missing_key", 1), ("SUP002", "duplicate_in_delivery", 1),
                       ("SUP002", "duplicate_in_delivery", 1)]
    assert result.inserted.count() == 1
    assert result.updated.count() == 2


def product_line(pid, cost, price, when=D1, active="Y", name="Thing"):
    return {"product_id": pid, "product_name": name, "category": "Hardware",
            "subcategory": "Tools", "brand": "Acme", "supplier_id": "SUP001",
            "unit_cost_aud": cost, "unit_price_aud": price, "weight_kg": "bad",
            "country_of_origin": "China", "is_active": active, "load_datetime": when}


def test_product_upsert_parses_money_and_margin(spark):
    current = spark.createDataFrame(
        [(7, "PRD1", "Old", "Toys", "Dolls", None, "SUP001", Decimal("5.00"), Decimal("10.00"),
          Decimal("1.00"), "China", True, datetime(2021, 1, 1))], schemas.nullable(schemas.DIM_PRODUCT))
    lines = [product_line("prd1 ", "6", "12.004", active="Yes", name="Renamed"),
             product_line("PRD2", "$1.00", "2.00"), product_line("PRD3", "1.00", "1e2"),
             product_line("PRD4", "11", "1"), product_line("PRD5", "3", "0")]
    result = loads.load_dim_product(staged(spark, "dim_product", lines), current, RUN)
    out = {r["product_id"]: r for r in result.table.collect()}
    assert out["PRD1"]["product_key"] == 7 and out["PRD1"]["category"] == "Toys"
    assert (out["PRD1"]["unit_price_aud"], out["PRD1"]["margin_pct"]) == (
        Decimal("12.00"), Decimal("50.00"))
    assert out["PRD1"]["is_active"] is False and out["PRD1"]["product_name"] == "Renamed"
    assert out["PRD4"]["margin_pct"] is None and out["PRD5"]["margin_pct"] is None
    assert out["PRD4"]["weight_kg"] is None
    assert sorted(r["product_key"] for r in out.values()) == [7, 8, 9]
    assert sorted((r["product_id"], r["reason"]) for r in result.rejects.collect()) == [
        ("PRD2", "bad_cost"), ("PRD3", "bad_price")]


def calendar(spark):
    rows = [(20250101, date(2025, 1, 1), 1, 1, "January", "Q1", 2025, "FY2024/25", 1,
             "Wednesday", False, True, False, "Summer")]
    return spark.createDataFrame(rows, schemas.nullable(schemas.DIM_DATE))


def day_line(date_id, day="2", text_date="2025-01-02", weekend="N"):
    return {"date_id": date_id, "date": text_date, "day": day, "month": "1",
            "month_name": "January", "quarter": "Q1", "year": "2025",
            "financial_year": "FY2024/25", "week_of_year": "1", "day_of_week": "Thursday",
            "is_weekend": weekend, "is_public_holiday": None, "is_eofy_month": "N ",
            "season": "Summer", "load_datetime": D1}


def test_calendar_insert_only(spark):
    lines = [day_line("20250101", day="9"), day_line("20250102"), day_line("20250102"),
             day_line(" 20250106", day="6", text_date="2025-01-06"),
             day_line("20250103", day="x", text_date="2025-01-03"),
             day_line("20250104", text_date="2025-01-04"),
             day_line("20250104", text_date="2025-01-04", weekend="y"),
             day_line("TBD"), day_line("2025-01-05")]
    result = loads.load_dim_date(staged(spark, "dim_date", lines), calendar(spark))
    out = {r["date_key"]: r for r in result.table.collect()}
    assert sorted(out) == [20250101, 20250102, 20250106]
    assert out[20250101]["day"] == 1
    assert out[20250102]["is_public_holiday"] is False
    assert out[20250106]["full_date"] == date(2025, 1, 6)
    assert sorted((r["date_id"], r["reason"]) for r in result.rejects.collect()) == [
        ("2025-01-05", "bad_date_id"), ("20250103", "bad_field"),
        ("20250104", "duplicate_key"), ("20250104", "duplicate_key"), ("TBD", "bad_date_id")]


def sale_line(sid, product="PRD1", store="STR1", when=D1, revenue="10.00", date_id="20250101",
              qty="1"):
    return {"sale_id": sid, "date_id": date_id, "product_id": product, "store_id": store,
            "channel": "Online", "quantity": qty, "unit_price_aud": "10", "discount_pct": "0",
            "net_unit_price": "10", "revenue_aud": revenue, "cost_aud": "4",
            "gross_profit_aud": "6", "gst_aud": "1", "payment_method": "Card",
            "load_datetime": when}


def star(spark):
    products = spark.createDataFrame(
        [(1, "PRD1", "P", "C", "S", None, None, Decimal("1"), Decimal("2"), None, None, True,
          None)], schemas.nullable(schemas.DIM_PRODUCT))
    stores = spark.createDataFrame(
        [(1, "STR1", "S", "C", "NSW", None, None, None, None, True, None)], schemas.nullable(schemas.DIM_STORE))
    fact = spark.createDataFrame(
        [(10, "S-OLD", 20250101, 1, 1, "Online", 1, Decimal("10"), Decimal("0"), Decimal("10"),
          Decimal("10"), Decimal("4"), Decimal("6"), Decimal("1"), "Card", None)],
        schemas.nullable(schemas.FACT_SALES))
    return calendar(spark), products, stores, fact


def test_fact_load_order_and_reasons(spark):
    dates, products, stores, fact = star(spark)
    lines = [
        sale_line("S-OLD", revenue="99.00"),               # loaded before: change ignored
        sale_line("S1"), sale_line("S1"),                   # identical lines load once
        sale_line("S2", revenue="N/A"),                     # bad amount now ...
        sale_line("S2", when=D2),                           # ... loads from the next delivery
        sale_line("s1 ", when=D2),                          # loaded by an earlier delivery
        sale_line("S3", product="PRD9"),                    # unknown product, skipped
        sale_line("S4", revenue="1.00"), sale_line("S4", revenue="2.00"),  # ambiguous
        sale_line("S5", date_id="20991231"), sale_line("S6", date_id="NULL"),
        sale_line("S7", qty="1.0"), sale_line(""), sale_line(None),
    ]
    result = loads.load_fact_sales(staged(spark, "fact_sales", lines), fact, dates, products,
                                   stores, RUN)
    appended = {r["sale_id"]: r for r in result.table.collect()}
    assert sorted(appended) == ["S1", "S2"]
    assert appended["S1"]["sale_key"] == 11 and appended["S2"]["sale_key"] == 12
    assert appended["S2"]["revenue_aud"] == Decimal("10.00")
    reasons = sorted((r["sale_id"] or "", r["reason"], r["line_count"])
                     for r in result.rejects.collect())
    assert reasons == [
        ("", "missing_sale_id", 1), ("", "missing_sale_id", 1), ("S-OLD", "already_loaded", 1),
        ("S2", "bad_amount", 1), ("S3", "unknown_product", 1),
        ("S4", "duplicate_in_delivery", 1), ("S4", "duplicate_in_delivery", 1),
        ("S5", "unknown_date", 1), ("S6", "bad_date", 1), ("S7", "bad_quantity", 1),
        ("s1 ", "already_loaded", 1)]
    recon = {r["load_datetime"]: r for r in
             loads.reconcile_fact_load(result.extra["lines"]).collect()}
    for r in recon.values():
        assert r["loaded"] + r["skipped"] + r["rejected"] == r["distinct_lines"]
    assert recon[D1]["staged_lines"] == 12 and recon[D1]["distinct_lines"] == 11
    assert (recon[D2]["loaded"], recon[D2]["skipped"]) == (1, 1)


def test_late_dimension_loads_on_a_later_run(spark):
    dates, products, stores, fact = star(spark)
    line = staged(spark, "fact_sales", [sale_line("S9", product="PRD2")])
    first = loads.load_fact_sales(line, fact, dates, products, stores, RUN)
    assert first.table.count() == 0
    more = products.unionByName(spark.createDataFrame(
        [(2, "PRD2", "P", "C", "S", None, None, Decimal("1"), Decimal("2"), None, None, True,
          None)], schemas.nullable(schemas.DIM_PRODUCT)))
    second = loads.load_fact_sales(line, fact, dates, more, stores, RUN)
    assert [r["product_key"] for r in second.table.collect()] == [2]
    after = fact.unionByName(second.table)
    third = loads.load_fact_sales(line, after, dates, more, stores, RUN)
    assert third.table.count() == 0
    assert [r["reason"] for r in third.rejects.collect()] == ["already_loaded"]
    assert after.where(F.col("sale_id") == "S9").count() == 1
