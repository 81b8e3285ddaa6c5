"""Loads against brute-force models that apply deliveries one at a time.

The inputs are small random deliveries built from made-up values, including
dirty ones (padded and lower-case keys, unparseable numbers, missing ids).
"""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll import schemas
from tillroll.plans import loads

DELIVERIES = [datetime(2025, 1, 5), datetime(2025, 1, 12), datetime(2025, 1, 19)]
RUN = datetime(2025, 2, 1)
PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
INT = re.compile(r"^[+-]?[0-9]+$")


def norm(key):
    return None if key is None else key.rstrip(" ").upper()


sale_lines = st.lists(st.fixed_dictionaries({
    "sale_id": st.sampled_from(["S1", "S2", "s1 ", "S3", "S-OLD", None, ""]),
    "date_id": st.sampled_from(["20250101", "20991231", "x", " 20250101"]),
    "product_id": st.sampled_from(["PRD1", "prd1 ", "PRD9"]),
    "store_id": st.sampled_from(["STR1", "STR2"]),
    "quantity": st.sampled_from(["1", "2", "1.0"]),
    "revenue_aud": st.sampled_from(["10.00", "N/A", "12.5", " 7"]),
    "load_datetime": st.sampled_from(DELIVERIES),
}), min_size=1, max_size=12)


def brute_force_fact_load(lines, loaded_ids):
    """Apply deliveries in order, one line at a time; returns (loaded, reasons)."""
    loaded = set(loaded_ids)
    appended, reasons = [], Counter()
    for delivery in sorted({ln["load_datetime"] for ln in lines}):
        distinct = sorted({tuple(sorted(ln.items(), key=lambda kv: kv[0]))
                           for ln in lines if ln["load_datetime"] == delivery}, key=repr)
        batch = [dict(t) for t in distinct]
        variants = Counter(norm(ln["sale_id"]) for ln in batch if ln["sale_id"])
        newly = set()
        for ln in batch:
            sid = ln["sale_id"]
            dk = ln["date_id"].strip(" ")
            money_ok = bool(PLAIN.match(ln["revenue_aud"].strip(" ")))
            if not sid:
                reason = "missing_sale_id"
            elif not INT.match(dk):
                reason = "bad_date"
            elif int(dk) != 20250101:
                reason = "unknown_date"
            elif norm(ln["product_id"]) != "PRD1":
                reason = "unknown_product"
            elif ln["store_id"] != "STR1":
                reason = "unknown_store"
            elif norm(sid) in loaded:
                reason = "already_loaded"
            elif not INT.match(ln["quantity"].strip(" ")):
                reason = "bad_quantity"
            elif not money_ok:
                reason = "bad_amount"
            elif variants[norm(sid)] > 1:
                reason = "duplicate_in_delivery"
            else:
                reason = None
            if reason is None:
                appended.append((sid, delivery))
                newly.add(norm(sid))
            else:
                reasons[(sid, delivery, reason)] += 1
        loaded |= newly
    return sorted(appended), reasons


def sale_row(ln):
    cols = schemas.STAGE_COLUMNS["fact_sales"]
    fixed = {"channel": "Online", "unit_price_aud": "10", "discount_pct": "0",
             "net_unit_price": "10", "cost_aud": "4", "gross_profit_aud": "6", "gst_aud": "1",
             "payment_method": "Card"}
    merged = {**fixed, **ln}
    return tuple(merged.get(c) for c in cols) + (ln["load_datetime"],)


@settings(max_examples=15, deadline=None)
@given(sale_lines)
def test_fact_load_matches_brute_force(spark, lines):
    dates = spark.createDataFrame(
        [(20250101, date(2025, 1, 1), 1, 1, "January", "Q1", 2025, "FY2024/25", 1,
          "Wednesday", False, True, False, "Summer")], schemas.nullable(schemas.DIM_DATE))
    products = spark.createDataFrame(
        [(1, "PRD1", "P", "C", "S", None, None, Decimal("1"), Decimal("2"), None, None, True,
          None)], schemas.nullable(schemas.DIM_PRODUCT))
    stores = spark.createDataFrame(
        [(1, "STR1", "S", "C", "NSW", None, None, None, None, True, None)],
        schemas.nullable(schemas.DIM_STORE))
    fact = spark.createDataFrame(
        [(5, "S-OLD", 20250101, 1, 1, "Online", 1, Decimal("10"), Decimal("0"), Decimal("10"),
          Decimal("10"), Decimal("4"), Decimal("6"), Decimal("1"), "Card", None)],
        schemas.nullable(schemas.FACT_SALES))
    staged = spark.createDataFrame([sale_row(ln) for ln in lines],
                                   schemas.STAGING["fact_sales"])
    result = loads.load_fact_sales(staged, fact, dates, products, stores, RUN)
    want_loaded, want_reasons = brute_force_fact_load(lines, {"S-OLD"})
    table = result.table.collect()
    got_loaded = sorted((r.sale_id, r.load_datetime) for r in
                        result.extra["lines"].where("reason IS NULL").collect())
    assert got_loaded == want_loaded
    assert sorted(r.sale_key for r in table) == list(range(6, 6 + len(want_loaded)))
    got_reasons = Counter()
    for r in result.rejects.collect():
        got_reasons[(r.sale_id, r.load_datetime, r.reason)] += 1
    assert got_reasons == want_reasons


supplier_lines = st.lists(st.fixed_dictionaries({
    "supplier_id": st.sampled_from(["SUP001", "sup001 ", "SUP002", "SUP003", "SUP004", None]),
    "supplier_name": st.sampled_from(["A", "B"]),
    "country": st.sampled_from(["Chile", "Peru"]),
    "reliability_score": st.sampled_from(["0.90", "1.20", None, "bad"]),
    "is_preferred": st.sampled_from(["Y", "y", "Yes", None]),
    "load_datetime": st.sampled_from(DELIVERIES),
}), min_size=1, max_size=10)


def brute_force_suppliers(current, lines):
    """Apply supplier deliveries in order; returns {supplier_id: (key, name, country, score, flag)}."""
    table = {sid: list(v) for sid, v in current.items()}
    next_key = max(v[0] for v in table.values()) + 1
    for delivery in sorted({ln["load_datetime"] for ln in lines}):
        batch = {tuple(sorted(((k, norm(v) if k == "supplier_id" else v)
                               for k, v in ln.items()), key=lambda kv: kv[0]))
                 for ln in lines if ln["load_datetime"] == delivery and ln["supplier_id"]}
        batch = [dict(t) for t in batch]
        counts = Counter(ln["supplier_id"] for ln in batch)
        for ln in sorted(batch, key=lambda x: x["supplier_id"]):
            sid = ln["supplier_id"]
            if counts[sid] > 1:
                continue
            raw = ln["reliability_score"]
            score = Decimal(raw).quantize(Decimal("0.01")) if raw and PLAIN.match(raw) else None
            flag = (ln["is_preferred"] or "").rstrip(" ").upper() == "Y"
            if sid in table:
                table[sid][1], table[sid][3], table[sid][4] = ln["supplier_name"], score, flag
            else:
                table[sid] = [next_key, ln["supplier_name"], ln["country"], score, flag]
                next_key += 1
    return {k: tuple(v) for k, v in table.items()}


@settings(max_examples=15, deadline=None)
@given(supplier_lines)
def test_supplier_upsert_matches_brute_force(spark, lines):
    current = {"SUP001": (1, "Old", "Vietnam", Decimal("0.80"), True),
               "SUP002": (2, "Two", "India", None, False)}
    cur_df = spark.createDataFrame(
        [(v[0], k, v[1], v[2], "Food", 10, v[3], None, 30, v[4], None)
         for k, v in current.items()], schemas.nullable(schemas.DIM_SUPPLIER))
    cols = schemas.STAGE_COLUMNS["dim_supplier"]
    rows = [tuple({**{"category": "Food", "lead_time_days": "5", "contract_start": None,
                      "payment_terms_days": "30"}, **ln}.get(c) for c in cols)
            + (ln["load_datetime"],) for ln in lines]
    staged = spark.createDataFrame(rows, schemas.STAGING["dim_supplier"])
    result = loads.load_dim_supplier(staged, cur_df, RUN)
    got = {r.supplier_id: (r.supplier_key, r.supplier_name, r.country, r.reliability_score,
                           r.is_preferred) for r in result.table.collect()}
    want = brute_force_suppliers(current, lines)
    # New keys are numbered by first delivery, then key; the model inserts in that order too.
    assert {k: v[1:] for k, v in got.items()} == {k: v[1:] for k, v in want.items()}
    assert sorted(v[0] for v in got.values()) == sorted(v[0] for v in want.values())
