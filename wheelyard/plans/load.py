"""The load job: new inspection sheets -> checked intake -> appended visits, sites, register and log.

Steps, each a DataFrame stage:
1. check the label pattern table (stop on any problem);
2. read the latest delivery of each sheet file;
3. parse headers and component parameters into wide intake rows;
4. drop sheets already loaded and duplicate sheets of one visit;
5. number the remaining files after the highest load number;
6. append visit rows the history lacks (stamped with the load time), new sites
   and new carriages;
7. drop unperformed entries from the intake register and add the new headers,
   flagged where their visit is now in the history;
8. log the outcome per file and renumber the visits.

The sheet rows as read and the per-sheet stage results are written to the
checkpoint folder, so that no later step reads the deliveries again, each
stage's plan stays short and a restarted stage re-reads them.
The written tables are the input of the next load.
"""

from __future__ import annotations

import datetime as _dt
import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelyard.config import SLOTS, VISIT_COLUMNS
from wheelyard.functions.dims import mapping_patterns
from wheelyard.operators import intake
from wheelyard.operators.changes import SERIALS, analyse_visits, computed_columns
from wheelyard.operators.registers import new_carriages
from wheelyard.operators.visits import number_visits
from wheelyard.plans.analysis import write_history
from wheelyard.session import cut_lineage, move_files
from wheelyard.sources import workbooks

REGISTER_COLUMNS = ("order_number", *intake.HEADER_COLUMNS, "performed")
# visits of one sheet share date and load number; those stored earlier come first
LOAD_ORDER = ("is_new", "loaded_at")


class MappingProblem(RuntimeError):
    """The label pattern table cannot drive a load."""


@dataclass
class LoadResult:
    """Registers after one load, and what the load changed in them."""

    new_visits: DataFrame      # appended visit rows (with load time)
    history: DataFrame         # visit history after the load, with visit_no and is_new
    register: DataFrame        # intake register after the load
    sites: DataFrame           # site register after the load
    log: DataFrame             # outcome per file
    new_sites: DataFrame       # sites appended by this load
    register_added: DataFrame  # register entries added by this load
    register_removed: DataFrame  # order numbers of entries dropped by this load
    carriages: DataFrame | None = None  # carriage register after the load, if one was given


def load_sheets(cells: DataFrame, mapping_rules: DataFrame, intake_log: DataFrame,
                visits: DataFrame, factories: DataFrame, loaded_at: _dt.datetime | None = None,
                check_patterns: bool = True, carriages: DataFrame | None = None, scan: bool = True) -> LoadResult:
    """Run one load over delivered sheet rows ``cells`` against the current registers.

    Without ``scan`` the rows of all deliveries of a file are taken together.
    """
    spark = cells.sparkSession
    if check_patterns:
        problems = intake.mapping_check(mapping_rules, intake.spark_pattern_check(spark)).collect()
        if problems:
            raise MappingProblem(", ".join(f"{r['key']}: {r['problem']}" for r in problems))
    stamp = loaded_at or _dt.datetime.now().replace(microsecond=0)
    patterns = mapping_patterns(mapping_rules)
    if scan:
        cells = cut_lineage(intake.sheet_scan(cells))
    visits = visits.drop(*computed_columns())

    asset_ids = cut_lineage(intake.sheet_asset_ids(cells, patterns))
    reconciled = cut_lineage(intake.section_reconcile(intake.sheet_sections(cells, patterns)))
    headers = intake.intake_headers(reconciled, asset_ids)
    blocks = cut_lineage(intake.sheet_blocks(cells, patterns))
    wide = cut_lineage(intake.widen(headers, intake.sheet_params_with_id(cells, patterns, blocks)))
    loaded = cut_lineage(intake.already_loaded(wide, intake_log))
    duplicates = cut_lineage(intake.duplicate_intake(wide, loaded))
    remaining = intake.remaining_intake(wide, loaded, duplicates)
    numbers = cut_lineage(intake.order_number_assign(remaining, intake_log, visits))
    rows = cut_lineage(intake.new_visits_with_file(remaining, numbers, visits))

    new_visits = rows.select(*VISIT_COLUMNS, F.lit(stamp).cast("timestamp_ntz").alias("loaded_at"))
    history = visits.withColumn("is_new", F.lit(False)).unionByName(
        new_visits.withColumn("is_new", F.lit(True)), allowMissingColumns=True)

    new_sites = intake.new_factories(remaining, factories)
    sites = factories.select("factory_code", "factory_name").unionByName(new_sites)
    if carriages is not None:
        unknown = new_carriages(history, carriages).select("carriage_code")
        carriages = carriages.unionByName(unknown, allowMissingColumns=True)

    stale = intake.stale_entries(intake_log.select(*REGISTER_COLUMNS), duplicates)
    added = cut_lineage(intake.register_entries(remaining, numbers, history))
    register = intake_log.select(*REGISTER_COLUMNS).join(
        stale.select("order_number"), "order_number", "left_anti").unionByName(added)

    log = intake.load_outcome_log(reconciled, asset_ids, loaded, duplicates, rows)
    return LoadResult(new_visits=new_visits, history=number_visits(history, ties=LOAD_ORDER), register=register,
                      sites=sites, log=log, new_sites=new_sites, register_added=added,
                      register_removed=stale.select("order_number"), carriages=carriages)


def with_codes(result: LoadResult) -> LoadResult:
    """The load with change codes and near-miss scores of every slot in its history.

    The columns of a visit travel with its analysis: visits of one sheet share
    their load number, so it cannot bring them together afterwards.
    """
    given = result.history.drop(*computed_columns())
    carry = tuple(c for c in given.columns if c not in ("order_number", "carriage_code", *SERIALS))
    a = analyse_visits(given, carry=carry, ties=LOAD_ORDER)
    codes = [F.col(f"{s.name}_{f}") for s in SLOTS for f in ("action", "err")]
    return replace(result, history=a.select(*given.columns, "visit_no", F.col("next_order_number").isNull().alias("is_last"),
                                            *codes))


def load_workbooks(spark: SparkSession, folder: str, mapping_rules: DataFrame, intake_log: DataFrame, visits: DataFrame,
                   factories: DataFrame, loaded_at: _dt.datetime | None = None) -> LoadResult:
    """Load the ``*.xlsx`` workbooks of ``folder``; those that cannot be read are logged and skipped."""
    return load_parsed(workbooks.read_workbooks(spark, folder), mapping_rules, intake_log, visits, factories, loaded_at)


def load_parsed(parsed: DataFrame, mapping_rules: DataFrame, intake_log: DataFrame, visits: DataFrame,
                factories: DataFrame, loaded_at: _dt.datetime | None = None) -> LoadResult:
    """Load parsed workbooks, with a log row for each one that could not be read."""
    parsed = cut_lineage(parsed)
    result = load_sheets(workbooks.sheet_rows(parsed), mapping_rules, intake_log, visits, factories, loaded_at)
    null = F.lit(None).cast("string")
    unread = workbooks.problems(parsed).select(
        F.lit("error").alias("level"), F.lit("unreadable").alias("event"), "source_file",
        null.alias("carriage_number"), null.alias("repair_date"))
    return replace(result, log=result.log.unionByName(unread))


def archive_workbooks(spark: SparkSession, folder: str, archive: str, day: _dt.date | None = None) -> int:
    """Move the workbooks of ``folder`` to a dated folder under ``archive``; returns how many.

    Call it after the results of the load are written.
    """
    return move_files(spark, folder, "*.xlsx", os.path.join(archive, (day or _dt.date.today()).isoformat()))


def write_load(result: LoadResult, out_dir: str) -> None:
    """Write the tables of a load under ``out_dir`` (one Parquet folder each).

    ``out_dir`` must not hold these tables yet; only the log grows.
    """
    write_history(result.history.drop("is_new"), os.path.join(out_dir, "repair_visits.parquet"))
    tables = {"intake_log": result.register, "factories": result.sites, "carriages": result.carriages}
    for name, table in tables.items():
        if table is not None:
            table.write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    result.log.write.mode("append").parquet(os.path.join(out_dir, "load_log.parquet"))
