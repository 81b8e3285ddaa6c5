"""The stored fact: loaded ids, the rules that guard it, and its months."""

from __future__ import annotations

import contextlib
import io
import os
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.constraints import ConstraintViolation
from tillroll.operators.keys import number_rows
from tillroll.plans import fact_upkeep, loads, pipeline
from tillroll.sources.loaded_ids import LoadedIds
from tillroll.sources.store import adopt_folder
from tillroll.sources.tables import read_staging, read_warehouse

RUN = datetime(2025, 2, 1)


def plan_of(df: DataFrame) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def files_below(folder: str) -> set[str]:
    return {os.path.join(top, name) for top, _, names in os.walk(folder) for name in names}


def test_loaded_ids_are_found_without_moving_them(spark, tmp_path):
    def ids(low: int, high: int) -> DataFrame:
        return spark.range(low, high).select(F.concat(F.lit("S"), "id").alias("_nsid"))

    table = LoadedIds(spark, str(tmp_path / "ids"), []).with_batch(ids(0, 500), "a", 7)
    unseen = table.with_batch(ids(500, 900), "b", 12)
    found = {r[0] for r in table.among(ids(450, 600)).collect()}
    assert found == {f"S{i}" for i in range(450, 500)}
    assert unseen.last_key == 12 and unseen.among(ids(450, 950)).count() == 450
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(unseen.among(ids(450, 600)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the ids that are asked for are dealt out.
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    # Another session knows the table by its path alone.
    other = spark.newSession()
    other.sql(f"DROP TABLE {unseen.name}")
    again = LoadedIds(other, unseen.path, unseen.batches, unseen.last_key, unseen.buckets)
    assert again.among(other.createDataFrame([("S899",), ("S900",)], "_nsid string")).count() == 1


def test_long_names_load_as_staged(spark, small_folder, tmp_path):
    """Made-up deliveries name products and stores with more characters than the declared length."""
    store, staging = adopt_folder(spark, small_folder, str(tmp_path)), read_staging(spark, small_folder)
    names = {"product": F.concat(F.repeat(F.lit("x"), 201), "product_id"), "store": F.concat(F.repeat(F.lit("y"), 201), "store_id")}
    longer = replace(staging, **{t: getattr(staging, t).withColumn(f"{t}_name", name) for t, name in names.items()})
    loaded = {r.table_name: r for r in pipeline.full_warehouse_load(spark, longer, store, RUN).collect()}
    for table in names:
        held = getattr(store.warehouse(), table).where(F.col(f"{table}_name").rlike("^[xy]{201}"))
        assert held.count() >= loaded[f"dim_{table}"].inserted > 0


def test_a_load_that_breaks_a_rule_changes_nothing(spark, small_folder, tmp_path, monkeypatch):
    """A made-up delivery names a store with more characters than the declared length, which is enforced here."""
    monkeypatch.setattr(pipeline, "WAIVED", pipeline.WAIVED - {("wh_store", "length", "store_name")})
    store, staging = adopt_folder(spark, small_folder, str(tmp_path)), read_staging(spark, small_folder)
    long_names = replace(staging, store=staging.store.withColumn("store_name", F.repeat(F.lit("x"), 201)))
    with pytest.raises(ConstraintViolation) as refused:
        pipeline.full_warehouse_load(spark, long_names, store, RUN)
    assert [rule[:3] for rule in refused.value.broken] == [("wh_store", "length", "store_name")]
    assert store.version() == 1
    # The tables hold a product name that is too long already; that does not stop a load.
    first = pipeline.full_warehouse_load(spark, staging, store, RUN).collect()
    held, paths = files_below(str(tmp_path)), store.paths()
    assert sum(r.inserted for r in first) > 0 and len(paths["fact_sales"]) > 1
    repeat = pipeline.full_warehouse_load(spark, read_staging(spark, small_folder), store, RUN).collect()
    assert [(r.table_name, r.rows_before, r.inserted, r.rows_after) for r in repeat] == [
        (r.table_name, r.rows_after, 0, r.rows_after) for r in first]
    assert store.version() == 2 and files_below(str(tmp_path)) == held
    # A corrected delivery is another one, and applies.
    corrected = replace(staging, store=staging.store.withColumn("store_name", F.upper("store_name")))
    pipeline.full_warehouse_load(spark, corrected, store, RUN)
    assert store.version() == 3 and store.warehouse().store.where("store_name = upper(store_name)").count() > 40


def test_later_steps_read_only_the_columns_they_need(spark, small_folder):
    """Classified and numbered sale lines are kept as compressed columns, not as whole rows."""
    staged, wh = read_staging(spark, small_folder).sale, read_warehouse(spark, small_folder)
    result = loads.load_fact_sales(staged, wh.sale, wh.date, wh.product, wh.store, RUN)
    numbered = number_rows(result.extra["lines"].where("reason is null"), ["load_datetime", "_nsid"], "sale_key", small_rows=0)
    assert "ReadSchema: struct<reason:string>" in plan_of(result.extra["lines"].select("reason"))
    assert "ReadSchema: struct<_range_place:bigint>" in plan_of(numbered.select("sale_key"))
    assert numbered.count() == result.table.count() > 0


def sales(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.drop("sale_key", "dw_insert_datetime").collect()))


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_upkeep_of_the_stored_fact(spark, request, tmp_path, which):
    """Merge small files, then withdraw a delivery from a fact that still has its batches."""
    folder = request.getfixturevalue(which)
    store, staged = adopt_folder(spark, folder, str(tmp_path)), read_staging(spark, folder).sale
    before = store.warehouse()
    fact_upkeep.store_by_month(store)
    assert Counter(store.warehouse().sale.collect()) == Counter(before.sale.collect())
    batches = fact_upkeep.load_deliveries(spark, store, staged, RUN)
    # The table of loaded ids is built once, and then follows the deliveries.
    assert len(os.listdir(tmp_path / "loaded_ids")) == 1
    loaded = store.version()
    whole = store.warehouse().sale
    at_once = loads.load_fact_sales(staged, before.sale, before.date, before.product, before.store, RUN).table
    assert sales(whole) == sales(before.sale) + sales(at_once)

    files = {r.year_month: r for r in fact_upkeep.compact_fact(spark, store).collect()}
    assert sum(r.files_before for r in files.values()) > len(files) == sum(r.files_after for r in files.values())
    assert sum(r.fact_rows for r in files.values()) == whole.count()
    # Readers of the old version still find its files, and the new one has the same rows.
    assert Counter(whole.collect()) == Counter(store.warehouse().sale.collect())
    held = files_below(str(tmp_path))
    assert all(r.files_before == r.files_after for r in fact_upkeep.compact_fact(spark, store).collect())
    assert files_below(str(tmp_path)) == held
    assert fact_upkeep.superseded_paths(store).count() > 0

    store.publish(store.paths(loaded))
    delivery, batch = sorted(batches.items())[1]
    removed = fact_upkeep.withdraw_delivery(spark, store, staged, delivery, batch, RUN).collect()
    others = staged.where(F.col("load_datetime") != F.lit(delivery).cast("timestamp_ntz"))
    without = loads.load_fact_sales(others, before.sale, before.date, before.product, before.store, RUN).table
    left = store.warehouse().sale
    assert sales(left) == sales(before.sale) + sales(without)
    assert len(removed) - sum(r.replaced_by is not None for r in removed) == whole.count() - left.count() > 0
    fact_upkeep.load_deliveries(spark, store, staged, RUN)
    assert store.warehouse().sale.count() == left.count()
