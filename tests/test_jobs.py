"""Jobs over the test tables: properties, round trips and brute-force comparisons."""

from __future__ import annotations

import contextlib
import io
import os
import warnings
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import admin, cleansing, loads, pipeline, quality
from tillroll.schemas import STAGE_COLUMNS
from tillroll.sources.store import adopt_folder
from tillroll.sources.staging import read_staged, replay_deliveries, stage_delivery
from tillroll.sources.tables import read_staging, read_table, read_warehouse, table_path
from tillroll.streaming.ingest import INGEST_COLUMNS, FactIngest

RUN = datetime(2025, 2, 1)


def rows(df, cols=None):
    picked = df.select(*(cols or df.columns))
    return sorted(tuple("" if v is None else str(v) for v in r) for r in picked.collect())


def test_approx_transactions_within_five_percent(spark, small_folder):
    wh = read_warehouse(spark, small_folder)
    approx = jobs.approx_monthly_transactions(spark, small_folder)
    exact = (wh.sale.join(wh.date, "date_key").join(wh.store, "store_key")
             .groupBy("year", "month", "store_id")
             .agg(F.count_distinct("sale_id").alias("n"), F.sum("revenue_aud").alias("r")))
    joined = approx.join(exact, ["year", "month", "store_id"], "full_outer").collect()
    assert len(joined) == approx.count() == exact.count()
    for r in joined:
        allowed = 5 if r.n < 100 else 0.05 * r.n
        assert abs(r.approx_transactions - r.n) <= allowed
        assert r.revenue_aud == r.r


def test_approx_quartiles_rank_error(spark, small_folder):
    got = {r.category: r for r in jobs.approx_selling_price_quartiles(spark, small_folder)
           .collect()}
    wh = read_warehouse(spark, small_folder)
    prices = (wh.sale.join(wh.product, "product_key").where(F.col("net_unit_price").isNotNull())
              .select("category", "net_unit_price").collect())
    by_cat: dict = {}
    for r in prices:
        by_cat.setdefault(r.category, []).append(r.net_unit_price)
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat].rows == n
        for q, est in ((0.25, got[cat].p25), (0.5, got[cat].p50), (0.75, got[cat].p75)):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_full_load_properties(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    store = adopt_folder(spark, folder, str(tmp_path / "wh"))
    staging = read_staging(spark, folder)
    first = {r.table_name: r for r in
             pipeline.full_warehouse_load(spark, staging, store, RUN).collect()}
    for r in first.values():
        assert r.rows_after == r.rows_before + r.inserted
    wh = store.warehouse()
    assert wh.sale.count() == first["fact_sales"].rows_after
    # Dimension steps do not depend on each other: each equals its own load.
    single = loads.load_dim_supplier(staging.supplier, read_table(spark, folder, "wh_supplier"),
                                     RUN).table
    assert rows(wh.supplier.drop("dw_insert_datetime")) == rows(
        single.drop("dw_insert_datetime"))
    second = {r.table_name: r for r in
              pipeline.full_warehouse_load(spark, staging, store, RUN).collect()}
    assert all(r.inserted == 0 for r in second.values())
    again = store.warehouse()
    assert rows(again.product) == rows(wh.product)
    assert again.sale.count() == wh.sale.count()


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_restart_equals_uninterrupted(spark, request, tmp_path, which):
    small_folder = request.getfixturevalue(which)
    staging = read_staging(spark, small_folder)
    clean = adopt_folder(spark, small_folder, str(tmp_path / "clean"))
    pipeline.full_warehouse_load(spark, staging, clean, RUN)
    store = adopt_folder(spark, small_folder, str(tmp_path / "restarted"))
    for stop_at in pipeline.STEPS:
        def interrupt(step, stop_at=stop_at):
            if step == stop_at:
                raise Stop(step)
        with contextlib.suppress(Stop):
            pipeline.full_warehouse_load(spark, staging, store, RUN, after_step=interrupt)
        assert store.version() == 1
        if stop_at == "dim_store":
            partial = pipeline.run_folders(store, staging, 1).output("fact_sales")
            read_table(spark, small_folder, "wh_sale").write.mode("overwrite").parquet(partial)
    pipeline.full_warehouse_load(spark, staging, store, RUN)
    a, b = clean.warehouse(), store.warehouse()
    for name in ("date", "supplier", "product", "store", "sale"):
        assert rows(getattr(a, name)) == rows(getattr(b, name)), name


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_streaming_ingest_matches_batch_load(spark, request, tmp_path, which):
    small_folder = request.getfixturevalue(which)
    stage_sale = read_table(spark, small_folder, "stage_sale")
    times = [r[0] for r in stage_sale.select("load_datetime").distinct()
             .orderBy("load_datetime").collect()]
    wh = read_warehouse(spark, small_folder)
    job = FactIngest(spark, [table_path(small_folder, "wh_sale")], wh.date, wh.product, wh.store,
                     str(tmp_path / "fact"), RUN)
    landing = tmp_path / "landing"
    for group in (times[:2], times[2:]):
        for ts in group:
            (stage_sale.where(F.col("load_datetime") == F.lit(ts)).coalesce(1).write
             .parquet(str(landing / f"d{times.index(ts)}")))
        job.start(str(landing)).awaitTermination()
    result = job.result()
    batch = loads.load_fact_sales(stage_sale, wh.sale, wh.date, wh.product, wh.store, RUN).table
    assert rows(result.appended, INGEST_COLUMNS) == rows(batch, INGEST_COLUMNS)
    full = wh.sale.select(INGEST_COLUMNS).unionByName(batch.select(INGEST_COLUMNS))
    want = (full.join(wh.store, "store_key").groupBy("store_id", "date_key")
            .agg(F.sum("revenue_aud").alias("revenue_aud"), F.count(F.lit(1)).alias("sales")))
    assert rows(result.daily) == rows(want.select("store_id", "date_key",
                                                  F.col("revenue_aud").cast("decimal(22,2)"),
                                                  "sales"))


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_a_failed_delivery_leaves_the_staging_table(spark, tmp_path):
    target = str(tmp_path / "staging")
    stage_delivery(spark.sql("select 'first' as line"), target, RUN)
    with pytest.raises(Exception, match="made up"):
        stage_delivery(spark.sql("select if(id < 5, 'second', raise_error('made up')) as line from range(9)"), target, RUN)
    assert [r.line for r in read_staged(spark, target).collect()] == ["first"]
    assert [r.line for r in stage_delivery(spark.sql("select 'third' as line"), target, RUN).collect()] == ["third"]


def test_no_deliveries_leave_no_staged_rows(spark):
    staged = spark.createDataFrame([], "line string, load_datetime timestamp_ntz")
    assert replay_deliveries(staged, "unused").isEmpty()


def test_fault_injection_counts(spark, small_folder):
    sale = read_table(spark, small_folder, "wh_sale")
    top = sale.agg(F.max("sale_key")).first()[0]
    for kind, (prefix, n, col, value) in {
            "negative_revenue": ("BAD", 50, None, None),
            "zero_quantity": ("ZQT", 30, "quantity", 0),
            "bad_discount": ("DSC", 20, "discount_pct", 150)}.items():
        p, first, overrides = admin.injection(kind)
        out = admin.injected_copies(sale, p, first, overrides, RUN).collect()
        assert sorted(r.sale_id for r in out) == sorted(f"{prefix}{i}" for i in range(1, n + 1))
        assert min(r.sale_key for r in out) == top + 1
        if col:
            assert {getattr(r, col) for r in out} == {value}
    originals = {r.sale_key: r.revenue_aud for r in sale.where("sale_key <= 50").collect()}
    p, first, overrides = admin.injection("negative_revenue")
    neg = admin.injected_copies(sale, p, first, overrides, RUN).collect()
    assert sorted(r.revenue_aud for r in neg) == sorted(-v for v in originals.values())


def test_fault_drill_moves_only_the_injected_checks(spark, small_folder):
    before = {r.check_name: r for r in
              quality.run_checks(read_warehouse(spark, small_folder)).collect()}
    after = {r.check_name: r for r in jobs.fault_injection_drill(spark, small_folder).collect()}
    assert set(after) == set(before)
    sale = read_table(spark, small_folder, "wh_sale")
    first50 = sale.where("sale_key <= 50")
    pos = first50.where("revenue_aud > 0").count() - first50.where("revenue_aud < 0").count()
    fact_checks = [n for n, r in before.items() if r.table_name == "dw.fact_sales"]
    for name in fact_checks:
        assert after[name].records_checked == before[name].records_checked + 100
    assert (after["Negative revenue check"].records_failed
            == before["Negative revenue check"].records_failed + pos)
    zqt = sale.where("sale_key <= 30 AND quantity > 0").count()
    assert (after["Zero/negative quantity check"].records_failed
            == before["Zero/negative quantity check"].records_failed + zqt)
    dsc = sale.where("sale_key <= 20 AND discount_pct BETWEEN 0 AND 100").count()
    assert (after["Discount % range check"].records_failed
            == before["Discount % range check"].records_failed + dsc)
    for name in ("Cost < Price check", "Date dimension completeness",
                 "Supplier reliability score range"):
        assert after[name].records_failed == before[name].records_failed


def test_fact_layout_round_trip_and_pruning(spark, small_folder, tmp_path):
    sale = read_table(spark, small_folder, "wh_sale")
    laid = admin.fact_layout(spark, sale, str(tmp_path / "fact"))
    assert rows(laid, sale.columns) == rows(sale)
    assert laid.where("year_month IS NOT NULL AND year_month * 100 > date_key").count() == 0
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        laid.where(F.col("year_month") == 202301).explain()
    assert "PartitionFilters: [isnotnull(year_month" in plan.getvalue()


def test_staging_reload_keeps_latest_delivery(spark, small_folder):
    staged = read_table(spark, small_folder, "stage_sale")
    latest = staged.agg(F.max("load_datetime")).first()[0]
    got = jobs.staging_reload(spark, small_folder)
    assert rows(got) == rows(staged.where(F.col("load_datetime") == F.lit(latest)))


def test_views_and_namespaces(spark, small_folder):
    views = {r.view_name for r in jobs.register_views(spark, small_folder).collect()}
    assert "vw_sales_yoy" in views and "vw_dq_latest_results" in views
    assert spark.sql("SELECT count(*) FROM vw_supplier_analysis").first()[0] > 0
    tables = jobs.warehouse_init(spark, small_folder).collect()
    assert len(tables) == 11
    assert spark.table("dw.fact_sales").count() == 0


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


@pytest.mark.parametrize("name", ["sales_monthly", "sales_yoy", "product_performance",
                                  "store_performance", "seasonality", "supplier_analysis",
                                  "rolling_30d_revenue", "fact_load_rejects", "dq_pass_rate",
                                  "enforce_constraints", "lenient_cast_sales"])
def test_plans_stay_in_the_jvm(spark, small_folder, name):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        getattr(jobs, name)(spark, small_folder).explain()
    text = plan.getvalue()
    assert not any(node in text for node in PYTHON_NODES)


def test_calendar_rules_reproduce_the_warehouse_calendar(spark, small_folder):
    built = jobs.calendar_dimension(spark, small_folder)
    current = read_table(spark, small_folder, "wh_date")
    assert built.join(current, "date_key", "left_anti").count() == 1
    assert rows(built.join(current.select("date_key"), "date_key", "left_semi")) == rows(current)


def test_check_run_appends_to_the_log(spark, small_folder, tmp_path):
    store = adopt_folder(spark, small_folder, str(tmp_path / "wh"))
    old = read_table(spark, small_folder, "check_log")
    top = old.agg(F.max("log_id")).first()[0]
    ts = datetime(2030, 1, 1, 9, 0, 0)
    written = pipeline.run_and_log_checks(spark, store, ts).collect()
    log = store.read("check_log")
    assert log.count() == old.count() + 10
    assert sorted(r.log_id for r in written) == list(range(top + 1, top + 11))
    assert rows(log.where(F.col("log_id") <= top), old.columns) == rows(old)


def test_revenue_totals_agree_across_reports(spark, small_folder):
    def total(df, col):
        return df.agg(F.sum(col)).first()[0]

    monthly = total(jobs.sales_monthly(spark, small_folder), "total_revenue_aud")
    assert monthly == total(jobs.sales_yoy(spark, small_folder), "current_revenue")
    seasonal = total(jobs.seasonality(spark, small_folder), "revenue_aud")
    assert seasonal == total(jobs.seasonality_true_3m(spark, small_folder), "revenue_aud")
    stores = total(jobs.store_performance(spark, small_folder), "total_revenue_aud")
    by_state = total(jobs.revenue_per_sqm_by_state(spark, small_folder), "revenue")
    assert stores == by_state
    products = total(jobs.product_performance(spark, small_folder), "total_revenue_aud")
    daily = total(jobs.rolling_30d_revenue(spark, small_folder), "daily_revenue")
    wh = read_warehouse(spark, small_folder)
    assert products == total(wh.sale.join(wh.product, "product_key"), "revenue_aud")
    assert daily == total(wh.sale.join(wh.date, "date_key"), "revenue_aud")


def test_two_check_runs_a_second_apart(spark, small_folder, tmp_path):
    store = adopt_folder(spark, small_folder, str(tmp_path / "wh"))
    first = datetime(2030, 1, 1, 9, 0, 0)
    pipeline.run_and_log_checks(spark, store, first)
    pipeline.run_and_log_checks(spark, store, first.replace(second=1))
    log = store.read("check_log")
    latest = quality.dq_latest_results(log).collect()
    assert len(latest) == 10 and {r.run_datetime for r in latest} == {first.replace(second=1)}
    summary = quality.dq_summary(log).first()
    assert summary.checks == 20


def test_date_range_reads_only_matching_months(spark, small_folder, tmp_path):
    sale = read_table(spark, small_folder, "wh_sale")
    laid = admin.fact_layout(spark, sale, str(tmp_path / "fact"))
    picked = admin.sales_between(laid, 20230105, 20230210)
    assert rows(picked, sale.columns) == rows(sale.where("date_key BETWEEN 20230105 AND 20230210"))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        picked.explain()
    assert "PartitionFilters: [isnotnull(year_month" in plan.getvalue()
    assert "(year_month" in plan.getvalue() and "202301" in plan.getvalue()


def test_full_load_over_empty_staging_changes_nothing(spark, small_folder, tmp_path):
    staging = read_staging(spark, small_folder)
    empty = type(staging)(*(df.limit(0) for df in (staging.date, staging.supplier,
                                                   staging.product, staging.store,
                                                   staging.sale)))
    store = adopt_folder(spark, small_folder, str(tmp_path / "wh"))
    summary = pipeline.full_warehouse_load(spark, empty, store, RUN).collect()
    assert all(r.inserted == 0 and r.updated == 0 and r.rejected == 0 for r in summary)
    assert all(r.rows_after == r.rows_before for r in summary)
    before = read_warehouse(spark, small_folder)
    assert rows(store.warehouse().supplier) == rows(before.supplier)


def test_writes_are_refused_when_a_rule_breaks(spark, small_folder, tmp_path):
    from tillroll.operators.constraints import ConstraintViolation, write_checked

    names = ["wh_sale", "wh_product", "wh_store", "wh_supplier", "wh_date"]
    tables = {n: read_table(spark, small_folder, n) for n in names}
    target = {n: str(tmp_path / n) for n in names}
    with pytest.raises(ConstraintViolation):
        write_checked(tables, target)
    assert not any(os.path.exists(p) for p in target.values())
    clean = dict(tables)
    sale = tables["wh_sale"]
    clean["wh_sale"] = (sale.join(tables["wh_date"].select("date_key"), "date_key", "left_semi")
                        .join(tables["wh_product"].select("product_key"), "product_key",
                              "left_semi")
                        .join(tables["wh_store"].select("store_key"), "store_key", "left_semi")
                        .dropna()
                        .dropDuplicates(["sale_id"]))
    write_checked({n: clean[n] for n in names}, {"wh_sale": target["wh_sale"]})
    assert spark.read.parquet(target["wh_sale"]).count() == clean["wh_sale"].count()


def test_lazy_and_materialised_yoy_agree(spark, small_folder):
    from tillroll.plans import reports

    wh = read_warehouse(spark, small_folder)
    assert rows(reports.sales_yoy(wh, materialize=False)) == rows(reports.sales_yoy(wh))


def test_a_stopped_load_takes_corrected_staging(spark, small_folder, tmp_path):
    """Corrections that change neither the number of lines nor their times are applied."""
    store, staging = adopt_folder(spark, small_folder, str(tmp_path)), read_staging(spark, small_folder)

    def stop(step: str) -> None:
        if step == "dim_supplier":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        pipeline.full_warehouse_load(spark, staging, store, RUN, after_step=stop)
    assert pipeline.staging_fingerprint(staging) == pipeline.staging_fingerprint(read_staging(spark, small_folder))
    corrected = replace(staging, supplier=staging.supplier.withColumn("supplier_name", F.concat(F.lit("New "), "supplier_name")))
    pipeline.full_warehouse_load(spark, corrected, store, RUN)
    names = [r[0] for r in store.warehouse().supplier.select("supplier_name").collect()]
    assert sum(name.startswith("New ") for name in names) > 30


def test_price_changes_follow_the_deliveries(spark):
    """A repeated price is no change, a second change starts from the first, ambiguous lines are out."""
    first, second = datetime(2025, 1, 1), datetime(2025, 1, 2)
    price = {("A", first): ["5"], ("A", second): ["5"], ("B", first): ["6"], ("B", second): ["8"], ("C", first): ["7", "9"],
             ("C", second): ["7"], ("D", first): ["4"], ("E", first): ["N/A"]}
    names = STAGE_COLUMNS["dim_product"]
    lines = [tuple({"product_id": key, "unit_cost_aud": "1", "unit_price_aud": p}.get(c) for c in names) + (at,)
             for (key, at), prices in price.items() for p in prices]
    staged = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in names) + ", load_datetime timestamp_ntz")
    product = spark.createDataFrame([(k, Decimal(4)) for k in "ABCDE"], "product_id string, unit_price_aud decimal(10,2)")
    got = cleansing.price_change_audit(staged, product).select("product_id", "load_datetime", "old_price_aud", "new_price_aud").collect()
    assert sorted(map(tuple, got)) == [("A", first, 4, 5), ("B", first, 4, 6), ("B", second, 6, 8), ("C", second, 4, 7)]


def test_a_stream_rejects_lines_of_one_sale_in_two_files(spark, small_folder, tmp_path):
    """The stream sees a delivery whole, so it loads what the batch load does."""
    wh, staged = read_warehouse(spark, small_folder), read_table(spark, small_folder, "stage_sale")
    landing = f"{tmp_path}/landing"
    for number, at in enumerate(r[0] for r in staged.select("load_datetime").distinct().collect()):
        one = staged.where(F.col("load_datetime").cast("string") == str(at))
        one.write.parquet(f"{landing}/{number}")
        # Invented second lines of sales, in a file of their own.
        one.limit(20).withColumn("revenue_aud", F.lit("1.00")).write.mode("append").parquet(f"{landing}/{number}")
    job = FactIngest(spark, [table_path(small_folder, "wh_sale")], wh.date, wh.product, wh.store, f"{tmp_path}/fact", RUN)
    job.start(landing).awaitTermination()
    everything = spark.read.parquet(f"{landing}/*")
    batch = loads.load_fact_sales(everything, wh.sale, wh.date, wh.product, wh.store, RUN).table
    assert rows(job.result().appended, ["sale_id", "revenue_aud"]) == rows(batch, ["sale_id", "revenue_aud"])
