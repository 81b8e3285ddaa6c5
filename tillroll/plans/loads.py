"""Warehouse loads: staged deliveries merged into the star schema.

Every load is a pure function ``staged, current -> LoadResult``: the new table
(a dimension snapshot, or the fact rows to append), the staged lines set aside
with a reason, and per-action row counts.  No load deletes a row.

Deliveries (staged rows sharing one ``load_datetime``) apply in time order.
Rather than looping over deliveries, each load resolves the order with
per-key aggregates: for a key, the earliest accepted delivery supplies the
inserted row and the latest supplies the updated columns, which is what
applying the deliveries one by one produces.

Identical staged lines count once.  A natural key carried by two different
lines of one delivery is ambiguous, so both are rejected for that delivery.
Natural keys compare upper-cased with trailing spaces removed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parse import (
    int_literal, iso_date, natural_key, plain_decimal, time_literal, yn_flag,
)
from tillroll.operators.joins import bounded_broadcast
from tillroll.operators.keys import max_key, number_rows
from tillroll.plans.reports import catalogue_margin_expr
from tillroll.schemas import FACT_MONEY, STAGE_COLUMNS
from tillroll.session import checkpoint_root, written_once
from tillroll.sources.loaded_ids import LoadedIds

NKEY = "_nkey"
DELIVERY = "load_datetime"


@dataclass
class LoadResult:
    """Outcome of one load step."""

    step: str
    table: DataFrame          # new snapshot (dimensions) or rows to append (fact)
    rejects: DataFrame        # staged lines set aside: staged columns, reason, line_count
    inserted: DataFrame       # one row per inserted target row (keys only)
    updated: DataFrame        # one row per (target key, delivery) matched and updated
    extra: dict = field(default_factory=dict)


def distinct_lines(staged: DataFrame, cols: list[str]) -> DataFrame:
    """Identical staged lines collapsed to one, with ``line_count``."""
    return staged.groupBy(*cols).agg(F.count(F.lit(1)).alias("line_count"))


# Dimension upserts ---------------------------------------------------------

@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is merged from its staging table."""

    step: str
    natural_key: str
    surrogate_key: str
    columns: list[str]                        # target columns after the surrogate key
    parsed: dict[str, Column]                 # target column -> expression over staged text
    update_columns: list[str]                 # columns a later delivery overwrites
    reject_reason: Column | None = None       # null for acceptable lines


def _typed(spec: DimensionSpec) -> list[Column]:
    return [spec.parsed.get(c, F.col(c)).alias(c) for c in spec.columns
            if c != spec.natural_key]


def upsert_dimension(spec: DimensionSpec, staged: DataFrame, current: DataFrame,
                     run_ts: datetime) -> LoadResult:
    """Type-1 upsert of a dimension by natural key over ordered deliveries."""
    staged_cols = STAGE_COLUMNS[spec.step]
    lines = distinct_lines(staged.withColumn(spec.natural_key, natural_key(spec.natural_key)),
                           staged_cols + [DELIVERY])
    lines = lines.withColumn(NKEY, F.col(spec.natural_key))
    missing = F.col(spec.natural_key).isNull()
    reason = F.when(missing, F.lit("missing_key"))
    if spec.reject_reason is not None:
        reason = reason.otherwise(spec.reject_reason)
    lines = lines.withColumn("_reason", reason)
    # Among acceptable lines, a key with two different lines in one delivery is ambiguous.
    # Other lines stay out of the join, so a mass of missing keys cannot pile onto one task.
    acceptable = lines.where(F.col("_reason").isNull())
    per_delivery = acceptable.groupBy(NKEY, DELIVERY).agg(F.count(F.lit(1)).alias("_variants"))
    checked = (acceptable.join(per_delivery, [NKEY, DELIVERY])
               .withColumn("_reason", F.when(F.col("_variants") > 1, F.lit("duplicate_in_delivery")))
               .drop("_variants"))
    lines = checked.unionByName(lines.where(F.col("_reason").isNotNull()))
    checkpoint_root(staged.sparkSession)
    lines = lines.checkpoint(eager=True)
    rejects = lines.where(F.col("_reason").isNotNull()).select(
        *staged_cols, DELIVERY, F.col("_reason").alias("reason"), "line_count")
    accepted = lines.where(F.col("_reason").isNull()).select(
        NKEY, DELIVERY, F.col(NKEY).alias(spec.natural_key), *_typed(spec))

    existing = current.select(F.col(spec.surrogate_key).alias("_skey"),
                              natural_key(spec.natural_key).alias(NKEY))
    per_key = accepted.groupBy(NKEY).agg(
        F.min(DELIVERY).alias("_first"),
        F.min_by(F.struct(*spec.columns), F.col(DELIVERY)).alias("_ins"),
        F.max_by(F.struct(*spec.update_columns), F.col(DELIVERY)).alias("_upd"))
    per_key = per_key.join(existing, NKEY, "left")

    # Known keys: overwrite the update columns with the latest delivery (nulls included).
    updates = per_key.where(F.col("_skey").isNotNull()).select(
        "_skey", *[F.col("_upd")[c].alias(f"_u_{c}") for c in spec.update_columns])
    kept = current.join(updates, current[spec.surrogate_key] == updates["_skey"], "left")
    kept = kept.select(
        spec.surrogate_key,
        *[(F.when(F.col("_skey").isNotNull(), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c)
           if c in spec.update_columns else F.col(c)) for c in spec.columns],
        "dw_insert_datetime")

    # New keys: first delivery's fields, later deliveries' update columns, a new key.
    new = per_key.where(F.col("_skey").isNull()).select(
        NKEY, "_first",
        *[(F.col("_upd")[c] if c in spec.update_columns else F.col("_ins")[c]).alias(c)
          for c in spec.columns])
    new = number_rows(new, ["_first", NKEY], spec.surrogate_key,
                      base=max_key(current, spec.surrogate_key))
    new = new.select(spec.surrogate_key, *spec.columns,
                     time_literal(run_ts).alias("dw_insert_datetime"))
    table = kept.unionByName(new)

    inserted = per_key.where(F.col("_skey").isNull()).select(NKEY)
    # Every accepted (key, delivery) matches an existing row except a new key's first one.
    updated = accepted.select(NKEY, DELIVERY).join(
        per_key.select(NKEY, "_first", "_skey"), NKEY).where(
        F.col("_skey").isNotNull() | (F.col(DELIVERY) > F.col("_first"))).select(
        NKEY, DELIVERY)
    return LoadResult(spec.step, table, rejects, inserted, updated, {"accepted": accepted})


def supplier_spec() -> DimensionSpec:
    """Suppliers: name, reliability and preferred flag follow the latest delivery."""
    return DimensionSpec(
        step="dim_supplier", natural_key="supplier_id", surrogate_key="supplier_key",
        columns=["supplier_id", "supplier_name", "country", "category", "lead_time_days",
                 "reliability_score", "contract_start", "payment_terms_days", "is_preferred"],
        parsed={
            "lead_time_days": int_literal("lead_time_days"),
            "reliability_score": plain_decimal("reliability_score", T.DecimalType(4, 2)),
            "contract_start": iso_date("contract_start"),
            "payment_terms_days": int_literal("payment_terms_days"),
            "is_preferred": yn_flag("is_preferred"),
        },
        update_columns=["supplier_name", "reliability_score", "is_preferred"],
    )


def product_spec() -> DimensionSpec:
    """Products: name, cost, price and active flag follow the latest delivery."""
    return DimensionSpec(
        step="dim_product", natural_key="product_id", surrogate_key="product_key",
        columns=["product_id", "product_name", "category", "subcategory", "brand", "supplier_id",
                 "unit_cost_aud", "unit_price_aud", "weight_kg", "country_of_origin", "is_active"],
        parsed={
            "unit_cost_aud": plain_decimal("unit_cost_aud", T.DecimalType(10, 2)),
            "unit_price_aud": plain_decimal("unit_price_aud", T.DecimalType(10, 2)),
            "weight_kg": plain_decimal("weight_kg", T.DecimalType(5, 2)),
            "is_active": yn_flag("is_active"),
        },
        update_columns=["product_name", "unit_cost_aud", "unit_price_aud", "is_active"],
        reject_reason=(
            F.when(plain_decimal("unit_cost_aud", T.DecimalType(10, 2)).isNull(), "bad_cost")
            .when(plain_decimal("unit_price_aud", T.DecimalType(10, 2)).isNull(), "bad_price")),
    )


def store_spec() -> DimensionSpec:
    """Stores: name, active flag and floor area follow the latest delivery."""
    return DimensionSpec(
        step="dim_store", natural_key="store_id", surrogate_key="store_key",
        columns=["store_id", "store_name", "city", "state", "postcode", "store_type", "open_date",
                 "floor_area_sqm", "is_active"],
        parsed={
            "state": F.rtrim("state"),
            "open_date": iso_date("open_date"),
            "floor_area_sqm": int_literal("floor_area_sqm"),
            "is_active": yn_flag("is_active"),
        },
        update_columns=["store_name", "is_active", "floor_area_sqm"],
    )


def load_dim_supplier(staged: DataFrame, current: DataFrame, run_ts: datetime) -> LoadResult:
    """Upsert suppliers: name, reliability and preferred flag of known ones; insert new."""
    return upsert_dimension(supplier_spec(), staged, current, run_ts)


def load_dim_product(staged: DataFrame, current: DataFrame, run_ts: datetime) -> LoadResult:
    """Upsert products whose cost and price parse, and recompute the catalogue margin."""
    result = upsert_dimension(product_spec(), staged, current, run_ts)
    result.table = result.table.withColumn(
        "margin_pct", catalogue_margin_expr(F.col("unit_cost_aud"), F.col("unit_price_aud")))
    return result


def load_dim_store(staged: DataFrame, current: DataFrame, run_ts: datetime) -> LoadResult:
    """Upsert stores: name, active flag and floor area of known ones; insert new."""
    return upsert_dimension(store_spec(), staged, current, run_ts)


# Calendar ------------------------------------------------------------------

def date_parsed() -> dict[str, Column]:
    """Calendar fields parsed from staged text; null when a field does not parse."""
    return {
        "full_date": iso_date("date"),
        "day": int_literal("day", T.ShortType()),
        "month": int_literal("month", T.ShortType()),
        "year": int_literal("year", T.ShortType()),
        "week_of_year": int_literal("week_of_year", T.ShortType()),
    }


DATE_COLUMNS = ["date_key", "full_date", "day", "month", "month_name", "quarter", "year",
                "financial_year", "week_of_year", "day_of_week", "is_weekend",
                "is_public_holiday", "is_eofy_month", "season"]


def load_dim_date(staged: DataFrame, current: DataFrame) -> LoadResult:
    """Insert staged days the calendar lacks; existing days never change.

    A line is used only when ``date_id`` is an integer literal.  A used line for a
    new day whose date, day, month, year or week does not parse is rejected, and
    two different lines for one new day are both rejected.
    """
    staged_cols = STAGE_COLUMNS["dim_date"]
    lines = (staged.groupBy(*staged_cols)
             .agg(F.count(F.lit(1)).alias("line_count"), F.min(DELIVERY).alias(DELIVERY))
             .withColumn("date_key", int_literal("date_id")))
    known = current.select("date_key", F.lit(True).alias("_known"))
    lines = lines.join(bounded_broadcast(known), "date_key", "left")
    parsed = date_parsed()
    bad_field = reduce(lambda a, b: a | b, [e.isNull() for e in parsed.values()])
    variants = (lines.where(F.col("date_key").isNotNull() & F.col("_known").isNull())
                .groupBy("date_key").agg(F.count(F.lit(1)).alias("_variants")))
    lines = lines.join(variants, "date_key", "left").withColumn(
        "_reason",
        F.when(F.col("date_key").isNull(), F.lit("bad_date_id"))
        .when(F.col("_known").isNotNull(), F.lit(None))
        .when(bad_field, F.lit("bad_field"))
        .when(F.col("_variants") > 1, F.lit("duplicate_key")))
    rejects = lines.where(F.col("_reason").isNotNull()).select(
        *staged_cols, DELIVERY, F.col("_reason").alias("reason"), "line_count")
    new = lines.where(F.col("date_key").isNotNull() & F.col("_known").isNull()
                      & F.col("_reason").isNull())
    new_rows = new.select(
        "date_key", *[parsed[c].alias(c) if c in parsed else
                      (yn_flag(c).alias(c) if c.startswith("is_") else F.col(c))
                      for c in DATE_COLUMNS[1:]])
    table = current.select(*DATE_COLUMNS).unionByName(new_rows)
    inserted = new.select("date_key")
    updated = new.select("date_key").limit(0)
    return LoadResult("dim_date", table, rejects, inserted, updated)


# Fact ----------------------------------------------------------------------

FACT_REASONS = ["missing_sale_id", "bad_date", "unknown_date", "unknown_product",
                "unknown_store", "already_loaded", "bad_quantity", "bad_amount",
                "duplicate_in_delivery"]
SKIP_REASONS = ["unknown_date", "unknown_product", "unknown_store", "already_loaded"]
FACT_COLUMNS = ["sale_key", "sale_id", "date_key", "product_key", "store_key", "channel",
                "quantity", *FACT_MONEY, "payment_method"]


def loaded_sale_ids(fact: DataFrame, candidates: DataFrame) -> DataFrame:
    """Normalised sale ids among ``candidates`` (column ``_nsid``) already in the fact.

    The candidate ids (one delivery batch) are the small side: when their count is
    proven small they are broadcast and the fact's ``sale_id`` column is scanned
    once without a shuffle; otherwise both sides shuffle on the id.
    """
    ids = candidates.select("_nsid").distinct()
    fact_ids = fact.select(natural_key("sale_id").alias("_nsid"))
    return fact_ids.join(bounded_broadcast(ids), "_nsid", "left_semi").distinct()


def resolve_sale_lines(staged: DataFrame, dates: DataFrame, products: DataFrame,
                       stores: DataFrame) -> DataFrame:
    """Every distinct staged sale line with its resolved keys and parsed values.

    ``_pre_ok`` marks lines with a sale id, date, product and store that resolve.
    """
    staged_cols = STAGE_COLUMNS["fact_sales"]
    lines = distinct_lines(staged, staged_cols + [DELIVERY])
    lines = lines.select(
        "*", natural_key("sale_id").alias("_nsid"), int_literal("date_id").alias("date_key"),
        natural_key("product_id").alias("_npid"), natural_key("store_id").alias("_nstid"),
        int_literal("quantity").alias("_qty"),
        *[plain_decimal(c, t).alias(f"_m_{c}") for c, t in FACT_MONEY.items()])
    date_keys = dates.select("date_key", F.lit(True).alias("_date_ok"))
    product_keys = products.select(natural_key("product_id").alias("_npid"), "product_key")
    store_keys = stores.select(natural_key("store_id").alias("_nstid"), "store_key")
    missing_id = F.col("sale_id").isNull() | (F.col("sale_id") == "")
    return (lines.join(bounded_broadcast(date_keys), "date_key", "left")
             .join(bounded_broadcast(product_keys), "_npid", "left")
             .join(bounded_broadcast(store_keys), "_nstid", "left")
             .withColumn("_missing", missing_id)
             .withColumn("_pre_ok", ~missing_id & F.col("date_key").isNotNull()
                         & F.col("_date_ok").isNotNull() & F.col("product_key").isNotNull()
                         & F.col("store_key").isNotNull()))


def classify_sale_lines(staged: DataFrame, wh_fact: DataFrame, dates: DataFrame,
                        products: DataFrame, stores: DataFrame, known: LoadedIds | None = None) -> DataFrame:
    """Every distinct staged sale line with its resolved keys, parsed values and outcome.

    ``reason`` is null for lines that load and otherwise the first reason that
    applies, in the order of ``FACT_REASONS``.  With ``known`` the fact is not read.

    The distinct and resolved lines are written once and every later step reads
    them.  Lines without a sale id never take part in the id joins, so a mass of missing
    ids cannot pile onto one reducer.  The per-id steps are aggregates (map-side combined),
    not windows.  They work on ids alone and are joined back together, so whole lines are
    shuffled once (AQE splits a hot id).
    """
    money_ok = reduce(lambda a, b: a & b, [F.col(f"_m_{c}").isNotNull() for c in FACT_MONEY])
    lines = (resolve_sale_lines(staged, dates, products, stores)
             .withColumn("_fits", F.col("_pre_ok") & F.col("_qty").isNotNull() & money_ok)
             .withColumn("_money_ok", money_ok).withColumn("_qty_ok", F.col("_qty").isNotNull())
             # Parsed again for the lines that load, as text and numbers together double what moves.
             .drop("_qty", "_npid", "_nstid", *[f"_m_{c}" for c in FACT_MONEY]))
    lines = written_once(lines, "resolved-sale-lines")

    keyed = lines.where(~F.col("_missing"))
    asked = keyed.where("_pre_ok")
    in_fact = (known.among(asked) if known else loaded_sale_ids(wh_fact, asked)).withColumn("_in_fact", F.lit(True))
    found = (keyed.groupBy("_nsid", F.col(DELIVERY).alias("_delivery"))
             .agg(F.count(F.lit(1)).alias("_variants"), F.bool_and("_fits").alias("_all_fit"))
             # Lines without a delivery time are not compared with each other.
             .withColumn("_variants", F.when(F.col("_delivery").isNotNull(), F.col("_variants")))
             .join(in_fact, "_nsid", "left"))
    first_load = (found.where(F.col("_all_fit") & F.col("_in_fact").isNull() & (F.col("_variants") == 1))
                  .groupBy("_nsid").agg(F.min("_delivery").alias("_first_load")))
    found = found.join(first_load, "_nsid", "left").drop("_all_fit").withColumnRenamed("_nsid", "_id")
    keyed = keyed.join(found, (F.col("_nsid") == F.col("_id")) & F.col(DELIVERY).eqNullSafe(F.col("_delivery")),
                       "left").drop("_id", "_delivery")
    unkeyed = (lines.where(F.col("_missing"))
               .withColumn("_in_fact", F.lit(None).cast("boolean"))
               .withColumn("_variants", F.lit(None).cast("long"))
               .withColumn("_first_load", F.lit(None).cast("timestamp_ntz")))
    lines = keyed.unionByName(unkeyed)
    already = F.col("_in_fact").isNotNull() | (F.col("_first_load") < F.col(DELIVERY))
    reason = (F.when(F.col("_missing"), F.lit("missing_sale_id"))
              .when(F.col("date_key").isNull(), F.lit("bad_date"))
              .when(F.col("_date_ok").isNull(), F.lit("unknown_date"))
              .when(F.col("product_key").isNull(), F.lit("unknown_product"))
              .when(F.col("store_key").isNull(), F.lit("unknown_store"))
              .when(already, F.lit("already_loaded"))
              .when(~F.col("_qty_ok"), F.lit("bad_quantity"))
              .when(~F.col("_money_ok"), F.lit("bad_amount"))
              .when(F.col("_variants") > 1, F.lit("duplicate_in_delivery")))
    return lines.withColumn("reason", reason)


def load_fact_sales(staged: DataFrame, wh_fact: DataFrame, dates: DataFrame,
                    products: DataFrame, stores: DataFrame, run_ts: datetime,
                    known: LoadedIds | None = None) -> LoadResult:
    """New sale lines to append, with new sale keys above every existing key.

    A warehouse store passes the table of its loaded ids as ``known``; without it the fact's
    ids and keys are scanned.
    """
    lines = written_once(classify_sale_lines(staged, wh_fact, dates, products, stores, known), "classified-sale-lines")
    staged_cols = STAGE_COLUMNS["fact_sales"]
    rejects = lines.where(F.col("reason").isNotNull()).select(
        *staged_cols, DELIVERY, "reason", "line_count")
    appended = lines.where(F.col("reason").isNull()).select(
        DELIVERY, "_nsid", "sale_id", "date_key", "product_key", "store_key", "channel",
        int_literal("quantity").alias("quantity"),
        *[plain_decimal(c, t).alias(c) for c, t in FACT_MONEY.items()], "payment_method")
    appended = number_rows(appended, [DELIVERY, "_nsid"], "sale_key",
                           base=known.last_key if known else max_key(wh_fact, "sale_key"))
    table = appended.select(*FACT_COLUMNS,
                            time_literal(run_ts).alias("dw_insert_datetime"))
    inserted = table.select("sale_id")
    updated = table.select("sale_id").limit(0)
    return LoadResult("fact_sales", table, rejects, inserted, updated, {"lines": lines})


def reconcile_fact_load(lines: DataFrame) -> DataFrame:
    """Per delivery: staged, distinct, loaded, skipped and rejected line counts."""
    skipped = F.col("reason").isin(*SKIP_REASONS)
    return lines.groupBy(DELIVERY).agg(
        F.sum("line_count").cast("long").alias("staged_lines"),
        F.count(F.lit(1)).cast("long").alias("distinct_lines"),
        F.count_if(F.col("reason").isNull()).cast("long").alias("loaded"),
        F.count_if(skipped).cast("long").alias("skipped"),
        F.count_if(F.col("reason").isNotNull() & ~skipped).cast("long").alias("rejected"))
