"""The full warehouse load: calendar, supplier, product and store merges, then
the fact append, as one restartable run.

Each step reads the tables the earlier steps produced, writes its output to
the run's own folder, validates what it wrote, then records the step as done.  The
warehouse itself changes only when every step is done and the added rows break no
declared rule: a new manifest version (see :mod:`tillroll.sources.store`) points the
dimensions at their new snapshots and adds the appended fact batch.  It also records
the staging that was applied, so a repeated load returns at once.  A stopped run is resumed by
running it again from the same published version: finished steps are read
back, an unfinished step's partial output is overwritten, and nothing is
appended twice.
"""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.constraints import enforce, require_unique
from tillroll.operators.keys import max_key
from tillroll.plans import loads, quality
from tillroll.plans.admin import row_counts
from tillroll.schemas import STAGE_COLUMNS
from tillroll.sources.csv import csv_by_name, stage_file
from tillroll.sources.loaded_ids import LoadedIds
from tillroll.sources.store import APPLIED, FACT, WITHDRAWN, WarehouseStore
from tillroll.sources.tables import STAGE_TABLES, WAREHOUSE_TABLES, Staging

LOG = logging.getLogger(__name__)

STEPS = ["dim_date", "dim_supplier", "dim_product", "dim_store", "fact_sales"]
SUMMARY_SCHEMA = ("table_name string, rows_before bigint, inserted bigint, updated bigint, "
                  "rejected bigint, rows_after bigint")


# Rules that do not stop a load.  Sales without a channel load, and reports show them under a null
# channel.  Texts load as staged, however long; ``rule_violations`` lists those beyond their length.
WAIVED = frozenset({("wh_sale", "not_null", "channel"), ("wh_sale", "length", "sale_id"), ("wh_product", "length", "product_name"),
                    ("wh_store", "length", "store_name"), ("wh_store", "length", "state")})


@dataclass
class RunFolders:
    """Where a run writes: the fact batch among those of the fact, all else in its own folder."""

    store_root: str
    run: str

    @property
    def root(self) -> str:
        return f"{self.store_root}/_runs/{self.run}"

    def output(self, step: str) -> str:
        return f"{self.store_root}/{FACT}/batch={self.run}" if step == FACT else f"{self.root}/{step}"

    def rejects(self, step: str) -> str:
        return f"{self.root}/rejects/{step}"

    @property
    def progress(self) -> str:
        return f"{self.root}/_progress"


def _done_steps(spark: SparkSession, folders: RunFolders) -> dict[str, dict]:
    try:
        rows = spark.read.json(folders.progress).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Nothing recorded yet.
        return {}
    return {r["step"]: r.asDict() for r in rows}


def _mark_done(spark: SparkSession, folders: RunFolders, record: dict) -> None:
    (spark.createDataFrame([record], "step string, rows_before long, inserted long, "
                                     "updated long, rejected long, rows_after long")
     .coalesce(1).write.mode("append").json(folders.progress))


def _validate(step: str, table: DataFrame) -> None:
    """Refuse a step whose output breaks a key rule; nothing has been published yet."""
    if step == "fact_sales":
        require_unique(table, ["sale_key"], step)
        require_unique(table.where(F.col("sale_id").isNotNull()),
                       [loads.natural_key("sale_id")], step)
    elif step == "dim_date":
        require_unique(table, ["date_key"], step)
    else:
        spec = {"dim_supplier": loads.supplier_spec(), "dim_product": loads.product_spec(),
                "dim_store": loads.store_spec()}[step]
        require_unique(table, [spec.surrogate_key], step)


def _counts(result: loads.LoadResult, rejected: DataFrame) -> dict[str, int]:
    """Inserted, updated and rejected counts of a step in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("what"), "n")
             for name, df in (("inserted", result.inserted), ("updated", result.updated),
                              ("rejected", rejected))]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).collect()
    return {r["what"]: int(r["n"]) for r in rows}


def _run_step(step: str, staging: Staging, tables: dict[str, DataFrame],
              run_ts: datetime, known: LoadedIds) -> loads.LoadResult:
    if step == "dim_date":
        return loads.load_dim_date(staging.date, tables["dim_date"])
    if step == "dim_supplier":
        return loads.load_dim_supplier(staging.supplier, tables["dim_supplier"], run_ts)
    if step == "dim_product":
        return loads.load_dim_product(staging.product, tables["dim_product"], run_ts)
    if step == "dim_store":
        return loads.load_dim_store(staging.store, tables["dim_store"], run_ts)
    return loads.load_fact_sales(staging.sale, tables["fact_sales"], tables["dim_date"],
                                 tables["dim_product"], tables["dim_store"], run_ts, known)


def _by_warehouse_name(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {WAREHOUSE_TABLES[step]: df for step, df in tables.items()}


def staging_fingerprint(staging: Staging) -> str:
    """A short digest of every line in staging, in any order.

    A stopped run resumes only over the same lines; corrected or new deliveries start a new run.
    """
    def lines(name: str, df: DataFrame) -> DataFrame:
        # The hash skips nulls, so their places are hashed too; a sum counts repeated lines.
        line = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
        return df.agg(F.count(F.lit(1)).alias("n"), F.sum(line.cast("decimal(20,0)")).alias("digest")).select(
            F.lit(name).alias("table"), "n", F.col("digest").cast("string").alias("digest"))

    parts = [lines(name, df) for name, df in (
        ("date", staging.date), ("supplier", staging.supplier), ("product", staging.product),
        ("store", staging.store), ("sale", staging.sale))]
    rows = reduce(DataFrame.unionByName, parts).collect()
    text = "|".join(f"{r['table']}:{r['n']}:{r['digest']}" for r in sorted(rows))
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def run_folders(store: WarehouseStore, staging: Staging, base_version: int) -> RunFolders:
    """Folders of the run that applies ``staging`` on top of ``base_version``."""
    return RunFolders(store.root, f"from-v{base_version}-{staging_fingerprint(staging)}")


def full_warehouse_load(spark: SparkSession, staging: Staging, store: WarehouseStore,
                        run_ts: datetime,
                        after_step: Callable[[str], None] | None = None) -> DataFrame:
    """Apply all staged deliveries to the warehouse and publish the result.

    Returns one row per warehouse table: rows before, inserted, updated (matched
    rows set, once per delivery), rejected (distinct staged lines set aside, not
    counting lines skipped as already present or as orphans) and rows after.
    ``after_step`` is called after each step is recorded (for drills and hooks).
    """
    started = time.monotonic()
    LOG.info("warehouse load started at %s", datetime.now().strftime("%Y-%m-%d %H:%M:%S"))
    base_version = store.version()
    paths = store.paths(base_version)
    if withdrawn := paths.get(WITHDRAWN):
        times = [loads.time_literal(datetime.fromisoformat(time)) for time in withdrawn]
        staging = replace(staging, sale=staging.sale.where(~F.coalesce(F.col(loads.DELIVERY).isin(times), F.lit(False))))
    folders = run_folders(store, staging, base_version)
    applied = folders.run.rpartition("-")[2]
    tables = {t: store.fact(paths[t]).drop("year_month") if t == FACT else spark.read.parquet(*paths[t]) for t in STEPS}
    if paths.get(APPLIED) == [applied]:
        LOG.info("the warehouse already holds this staging")
        same = row_counts(tables, column="table_name").collect()
        return spark.createDataFrame([(r.table_name, r.rows, 0, 0, 0, r.rows) for r in same], SUMMARY_SCHEMA)
    done = _done_steps(spark, folders)
    known = store.loaded_ids(paths)
    before, new_paths, summary = dict(tables), dict(paths), []
    for step in STEPS:
        out = folders.output(step)
        if step not in done:
            result = _run_step(step, staging, tables, run_ts, known)
            if step == FACT:
                store.write_fact(result.table, folders.run)
                written = store.fact(store.months_of(folders.run))
            else:
                result.table.write.mode("overwrite").parquet(out)
                written = spark.read.parquet(out)
            # Checked on the run's own copy: nothing is published until every step passes.
            _validate(step, written)
            result.rejects.write.mode("overwrite").parquet(folders.rejects(step))
            rows_before = tables[step].count()
            rejected = spark.read.parquet(folders.rejects(step))
            if step == FACT:
                rejected = rejected.where(~F.col("reason").isin(*loads.SKIP_REASONS))
            counts = _counts(result, rejected)
            record = {"step": step, "rows_before": rows_before, **counts,
                      "rows_after": rows_before + counts["inserted"]}
            if step != FACT and written.count() != record["rows_after"]:
                raise RuntimeError(f"{step}: snapshot row count does not add up")
            _mark_done(spark, folders, record)
            done[step] = record
        if after_step is not None:
            after_step(step)
        if step != FACT:
            new_paths[step] = [out]
            tables[step] = spark.read.parquet(out)
        summary.append(done[step])
    added_paths = store.months_of(folders.run)
    added = store.fact(added_paths).drop("year_month")
    # Old rows are not checked again: of the fact only the new batch counts.
    enforce(_by_warehouse_name(tables | {FACT: added}), _by_warehouse_name(before | {FACT: added.limit(0)}), WAIVED)
    if added_paths:
        known = known.with_batch(added.select(loads.natural_key("sale_id").alias("_nsid")), folders.run, max_key(added, "sale_key"))
    version = store.publish_fact(new_paths, [*paths[FACT], *added_paths], known, applied)
    LOG.info("warehouse load published version %d in %d ms", version,
             int((time.monotonic() - started) * 1000))
    rows = [(r["step"], r["rows_before"], r["inserted"], r["updated"], r["rejected"],
             r["rows_after"]) for r in summary]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def append_facts(spark: SparkSession, store: WarehouseStore, rows: DataFrame,
                 name: str, known: LoadedIds | None = None) -> DataFrame:
    """Append fact rows as a new batch, named after the version and ``name``, and publish them.

    ``known`` is the table of loaded ids, if the caller has it already.
    """
    paths, name = store.paths(), f"v{store.version() + 1}-{name}"
    known = known or store.loaded_ids(paths)
    added_paths = store.write_fact(rows, name)
    added = store.fact(added_paths).drop("year_month")
    known = known.with_batch(added.select(loads.natural_key("sale_id").alias("_nsid")), name, max_key(added, "sale_key"))
    store.publish_fact(paths, [*paths[FACT], *added_paths], known)
    return added


def run_and_log_checks(spark: SparkSession, store: WarehouseStore,
                       run_ts: datetime) -> DataFrame:
    """Run the ten checks on the published warehouse and append them to its check log.

    The log keeps its old rows; the ten new rows share one run time and get log ids
    above the log's maximum.  Returns the ten rows as written.
    """
    paths = store.paths()
    log_out = f"{store.root}/check_log/run-{run_ts:%Y%m%dT%H%M%S%f}"
    written = quality.run_and_log(spark, store.warehouse(), store.read("check_log"), log_out,
                                  run_ts)
    paths["check_log"] = list(paths["check_log"]) + [log_out]
    store.publish(paths)
    return written


def end_to_end_run(spark: SparkSession, csv_folder: str, store: WarehouseStore,
                   run_ts: datetime) -> DataFrame:
    """Stage the five CSV exports, load the warehouse, run and log the checks, count rows.

    Files are ``<csv_folder>/<staging table>.csv`` (for example ``stage_sale.csv``),
    staged by header name.  An export carrying ``load_datetime`` keeps its deliveries
    apart.  Staging and loading publish nothing until they finish, so a failure
    there leaves the warehouse and the check log unchanged; a failing check does
    not stop the run.  Returns ``table_name, row_count`` per warehouse table.
    """
    staged = {}
    for step, name in STAGE_TABLES.items():
        staged[step] = stage_file(spark, csv_by_name, f"{csv_folder}/{name}.csv",
                                  STAGE_COLUMNS[step], run_ts,
                                  f"{store.root}/staging/{name}", keep_file_load_time=True)
    staging = Staging(staged["dim_date"], staged["dim_supplier"], staged["dim_product"],
                      staged["dim_store"], staged["fact_sales"])
    full_warehouse_load(spark, staging, store, run_ts)
    run_and_log_checks(spark, store, run_ts)
    counts = [(r["table_name"], r["rows"]) for r in
              row_counts(store.warehouse().as_dict(), column="table_name").collect()]
    for name, rows in counts:
        print(f"{name}: {rows} rows")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
