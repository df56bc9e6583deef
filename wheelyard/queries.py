"""Named queries over a folder of tables: each takes (spark, base folder) and returns a DataFrame.

These are the entry points a scheduler or notebook calls; each reads only
the tables it needs and leaves execution to Spark.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelyard.functions import dims
from wheelyard.session import cut_lineage, ensure_checkpoint_dir, temporary_stages
from wheelyard.operators import changes, exposure, intake, pairing, registers, rules, stats, stays, versions, visits, wear
from wheelyard.plans.load import LoadResult, load_sheets, with_codes, write_load
from wheelyard.plans.registers import write_edited_register, write_extended_register
from wheelyard.sources.tables import Tables


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _analysed(t: Tables) -> DataFrame:
    """Visit history with change codes and scores, materialised once in the checkpoint folder.

    This is the table the analysis job writes back; reports read it instead
    of re-running the neighbour analysis in each branch of their plans.
    """
    return cut_lineage(changes.analysed_history(t.repair_visits))


def _new_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for what one run of a job writes."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex}")


# --- visit history ----------------------------------------------------------

def visit_numbers(spark: SparkSession, base: str) -> DataFrame:
    return visits.visit_numbers(_t(spark, base).repair_visits)


def visit_neighbours(spark: SparkSession, base: str) -> DataFrame:
    return visits.visit_neighbours(_t(spark, base).repair_visits)


def carriage_last_visit(spark: SparkSession, base: str) -> DataFrame:
    return visits.carriage_last_visit(_t(spark, base).repair_visits)


def visit_date_check(spark: SparkSession, base: str) -> DataFrame:
    return visits.visit_date_check(_t(spark, base).repair_visits)


def repeated_visits(spark: SparkSession, base: str) -> DataFrame:
    return visits.repeated_visits(_t(spark, base).repair_visits)


def visits_between_marks(spark: SparkSession, base: str) -> DataFrame:
    return visits.visits_between_marks(_t(spark, base).repair_visits)


def visit_sequence_tag(spark: SparkSession, base: str) -> DataFrame:
    return visits.visit_sequence_tag(_t(spark, base).repair_visits)


def visit_intervals(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return visits.visit_intervals(t.repair_visits, t.carriages)


def first_visit_exclusions(spark: SparkSession, base: str) -> DataFrame:
    return visits.first_visit_exclusions(_t(spark, base).repair_visits)


# --- change analysis --------------------------------------------------------

def component_changes(spark: SparkSession, base: str) -> DataFrame:
    return changes.component_changes(_t(spark, base).repair_visits)


def serial_near_miss(spark: SparkSession, base: str) -> DataFrame:
    return changes.serial_near_miss(_t(spark, base).repair_visits)


def serial_typo_candidates(spark: SparkSession, base: str) -> DataFrame:
    return changes.serial_typo_candidates(_t(spark, base).repair_visits)


# --- slots, events and replacement reports ----------------------------------


def component_pairings(spark: SparkSession, base: str) -> DataFrame:
    """Each installed component beside the one whose place it took, for warranty claims and part swaps."""
    return pairing.component_pairings(_t(spark, base).repair_visits)


def component_stays(spark: SparkSession, base: str) -> DataFrame:
    return stays.component_stays(_t(spark, base).repair_visits)


def component_event_versions(spark: SparkSession, base: str) -> DataFrame:
    """Component events with the period in which each was known, to reproduce past reports."""
    return versions.component_event_versions(_t(spark, base).repair_visits)


def damage_trace(spark: SparkSession, base: str, carriage: int = 49999999, since: str = "2015-01-01") -> DataFrame:
    """Carriages that damage of one carriage may have reached through moved components."""
    return exposure.damage_trace(cut_lineage(component_stays(spark, base)), _t(spark, base).repair_visits, carriage,
                                 dt.date.fromisoformat(since))


LAST_EXPORT = "2025-01-01 00:00:00"


# --- registers ----------------------------------------------------------------

def carriage_key_values(spark: SparkSession, base: str) -> DataFrame:
    return registers.carriage_key_values(_t(spark, base).carriages)


def carriage_record_card(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return registers.carriage_record_card(t.carriages, t.code_dictionary)


def value_lists(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return registers.value_lists(t.carriages, t.code_dictionary)


def carriage_edits_latest(spark: SparkSession, base: str) -> DataFrame:
    return registers.carriage_edits_latest(_t(spark, base).carriage_edits)


def carriage_edits_apply(spark: SparkSession, base: str) -> DataFrame:
    """Write the carriage register with all edits applied into a new folder; returns it."""
    t = _t(spark, base)
    return write_edited_register(t.carriages, t.carriage_edits, os.path.join(_new_folder(spark, "register"), "carriages.parquet"))


def new_carriages(spark: SparkSession, base: str) -> DataFrame:
    """Carriages that only visits know; the register with them is written into a new folder."""
    t = _t(spark, base)
    write_extended_register(t.repair_visits, t.carriages, os.path.join(_new_folder(spark, "register"), "carriages.parquet"))
    return registers.new_carriages(t.repair_visits, t.carriages)


def unknown_sites(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return registers.unknown_sites(t.repair_visits, t.factories)


def carriage_rank(spark: SparkSession, base: str) -> DataFrame:
    return registers.carriage_rank(_t(spark, base).carriages)


def visit_decode(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return registers.visit_decode(t.repair_visits, t.factories, t.code_dictionary)


def site_activity_by_year(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return registers.site_activity_by_year(t.repair_visits, t.factories, t.code_dictionary)


def carriage_visit_history(spark: SparkSession, base: str,
                           carriage: int = 49999999) -> DataFrame:
    t = _t(spark, base)
    return registers.carriage_visit_history(t.repair_visits, t.factories, t.code_dictionary,
                                            carriage)


# --- wheel-set lifetimes ------------------------------------------------------


# --- summaries ------------------------------------------------------------------

def replacements_by_site_year(spark: SparkSession, base: str) -> DataFrame:
    return stats.replacements_by_site_year(_analysed(_t(spark, base)))


def typo_rate_by_site(spark: SparkSession, base: str) -> DataFrame:
    return stats.typo_rate_by_site(changes.analyse_visits(_t(spark, base).repair_visits, carry=("factory",)))


# --- sheet intake -----------------------------------------------------------------

def _patterns(t: Tables) -> dict[str, str]:
    return dims.mapping_patterns(t.mapping_rules)


def _load_steps(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The load checks in order, over the delivered sheet rows."""
    t = _t(spark, base)
    p = _patterns(t)
    cells = t.sheet_cells
    # per-sheet stage results are small; writing them to the checkpoint folder
    # keeps each later step's plan short and lets a restarted step reuse them
    asset_ids = cut_lineage(intake.sheet_asset_ids(cells, p))
    reconciled = cut_lineage(intake.section_reconcile(intake.sheet_sections(cells, p)))
    headers = intake.intake_headers(reconciled, asset_ids)
    wide = cut_lineage(intake.widen(headers, intake.sheet_params_with_id(cells, p)))
    loaded = cut_lineage(intake.already_loaded(wide, t.intake_log))
    duplicates = cut_lineage(intake.duplicate_intake(wide, loaded))
    remaining = intake.remaining_intake(wide, loaded, duplicates)
    return {"cells": cells, "asset_ids": asset_ids, "reconciled": reconciled, "wide": wide,
            "loaded": loaded, "duplicates": duplicates, "remaining": remaining, "tables": t}


def sheet_scan(spark: SparkSession, base: str) -> DataFrame:
    return intake.sheet_scan(_t(spark, base).sheet_cells)


def sheet_asset_ids(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return intake.sheet_asset_ids(t.sheet_cells, _patterns(t))


def sheet_sections(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return intake.sheet_sections(t.sheet_cells, _patterns(t))


def section_reconcile(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return intake.section_reconcile(intake.sheet_sections(t.sheet_cells, _patterns(t)))


def intake_headers(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    p = _patterns(t)
    return intake.intake_headers(intake.section_reconcile(intake.sheet_sections(t.sheet_cells, p)),
                                 intake.sheet_asset_ids(t.sheet_cells, p))


def sheet_blocks(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return intake.sheet_blocks(t.sheet_cells, _patterns(t))


def wheelset_params(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return intake.wheelset_params(t.sheet_cells, _patterns(t))


def beam_params(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return intake.beam_params(t.sheet_cells, _patterns(t))


def frame_params(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return intake.frame_params(t.sheet_cells, _patterns(t))


def sheet_params(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return intake.sheet_params(t.sheet_cells, _patterns(t))


def wide_intake(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return intake.wide_intake(t.sheet_cells, _patterns(t))


def label_classify(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rules.label_classify(t.sheet_cells, t.mapping_rules)


def label_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Mapping keys proposed for sheet labels that no pattern recognises."""
    t = _t(spark, base)
    return rules.label_suggestions(t.sheet_cells, t.mapping_rules)


def sheet_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Values of delivered sheets that differ from the stored visit they repeat."""
    t = _t(spark, base)
    return intake.sheet_corrections(intake.wide_intake(t.sheet_cells, _patterns(t)), t.repair_visits)


def mapping_check(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return intake.mapping_check(t.mapping_rules, intake.spark_pattern_check(spark))


def already_loaded(spark: SparkSession, base: str) -> DataFrame:
    return _load_steps(spark, base)["loaded"]


def duplicate_intake(spark: SparkSession, base: str) -> DataFrame:
    return _load_steps(spark, base)["duplicates"]


def order_number_assign(spark: SparkSession, base: str) -> DataFrame:
    s = _load_steps(spark, base)
    return intake.order_number_assign(s["remaining"], s["tables"].intake_log)


def _new_visits(spark: SparkSession, base: str) -> tuple[dict, DataFrame]:
    s = _load_steps(spark, base)
    t = s["tables"]
    numbers = intake.order_number_assign(s["remaining"], t.intake_log)
    return s, intake.new_visits_with_file(s["remaining"], numbers, t.repair_visits)


def new_visits(spark: SparkSession, base: str) -> DataFrame:
    from wheelyard.config import VISIT_COLUMNS
    _, rows = _new_visits(spark, base)
    return rows.select(*VISIT_COLUMNS)


def new_factories(spark: SparkSession, base: str) -> DataFrame:
    s = _load_steps(spark, base)
    return intake.new_factories(s["remaining"], s["tables"].factories)


def load_outcome_log(spark: SparkSession, base: str) -> DataFrame:
    s = _load_steps(spark, base)
    rows = intake.new_visits_with_file(s["remaining"], None, s["tables"].repair_visits)
    return intake.load_outcome_log(s["reconciled"], s["asset_ids"], s["loaded"], s["duplicates"], rows)


def intake_performed_flags(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return intake.intake_performed_flags(t.intake_log, t.repair_visits)


def unperformed_intake(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return intake.unperformed_intake(t.intake_log, t.repair_visits)


def sheet_file_status(spark: SparkSession, base: str) -> DataFrame:
    s = _load_steps(spark, base)
    return intake.sheet_file_status(s["cells"], s["asset_ids"], s["reconciled"], s["loaded"],
                                    s["duplicates"])


# --- jobs -----------------------------------------------------------------------------


LOADED_AT = dt.datetime(2025, 7, 1)


def _load(spark: SparkSession, base: str, **options) -> LoadResult:
    t = _t(spark, base)
    return load_sheets(t.sheet_cells, t.mapping_rules, t.intake_log, t.repair_visits, t.factories,
                       loaded_at=LOADED_AT, **options)


def sheet_intake_load(spark: SparkSession, base: str) -> DataFrame:
    """Visit history after loading the delivered sheets, renumbered (the load job's main output)."""
    return _load(spark, base).history.drop("is_new")


def load_register_update(spark: SparkSession, base: str) -> DataFrame:
    """Load the delivered sheets and write the intake register as it stands then, into a new folder."""
    path = os.path.join(_new_folder(spark, "register"), "intake_log.parquet")
    with temporary_stages(spark):
        _load(spark, base, scan=False).register.write.parquet(path)
    return spark.read.parquet(path)


def sheet_load_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Load the delivered sheets, analyse the extended history and write all registers into a new folder.

    Returns one row for each visit and slot, with ``is_new`` for visits of this load.
    """
    out = _new_folder(spark, "load")
    result = with_codes(_load(spark, base, carriages=_t(spark, base).carriages, scan=False))
    result = replace(result, history=cut_lineage(result.history))
    write_load(result, out)
    rows = [F.struct(F.lit(s).alias("slot"), F.col(s).alias("serial"), F.col(f"{s}_action").alias("action"),
                     F.col(f"{s}_err").alias("err")) for s in changes.SERIALS]
    return result.history.select("carriage_code", "visit_no", "order_number", "repair_date_iso", F.inline(F.array(*rows)),
                                 "is_new")


def history_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Clean the visit history into a new folder; returns serials before and after, with change codes."""
    from wheelyard.plans.cleanup import clean_history, slot_changes, write_cleanup
    out = _new_folder(spark, "cleanup")
    with temporary_stages(spark):
        write_cleanup(clean_history(_t(spark, base).repair_visits), out)
    return slot_changes(spark.read.parquet(os.path.join(out, "repair_visits.parquet")))
