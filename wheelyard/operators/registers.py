"""Carriage and site registers: record cards, choice lists, keyed edits, decoding, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelyard.functions.dims import bounded_broadcast, decode_visits, site_names, repair_type_names
from wheelyard.functions.exprs import blank, lead_int, padded_code
from wheelyard.operators.sequence import global_rank

# Register columns in card order (ordinal = position + 1).
CARRIAGE_COLUMNS = ("carriage_code", "type", "owner", "decommission", "factory", "release_date",
                    "model", "caliber", "capacity", "is_ignored")
# Fields an edit batch may change.
EDITABLE_FIELDS = ("type", "owner", "decommission", "factory", "release_date", "model",
                   "caliber", "capacity", "is_ignored")


def carriage_key_values(carriages: DataFrame) -> DataFrame:
    """Every register row as (carriage_code, ordinal, key, value) rows, values as text, NULL as ''."""
    items = [F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("key"),
                      F.coalesce(F.col(c).cast("string"), F.lit("")).alias("value"))
             for i, c in enumerate(CARRIAGE_COLUMNS)]
    return carriages.select("carriage_code", F.inline(F.array(*items)))


def card_fields(code_dictionary: DataFrame) -> DataFrame:
    """Per captioned key: caption and editing flags (one row per key)."""
    d = code_dictionary
    captions = (d.where((F.col("block") == "carriage_info") & F.col("value").isNotNull())
                .groupBy("key").agg(F.min("value").alias("map_key")))
    params = d.where(F.col("block") == "carriage_info_param").groupBy("key").agg(
        F.max(F.when(F.col("type") == "noneditable", 1).otherwise(0)).alias("nonedit"),
        F.max(F.when(F.col("type") == "boolean", 1).otherwise(0)).alias("boolean"),
        F.max(F.when(F.col("type") == "list", 1).otherwise(0)).alias("list"),
        F.max(F.when(F.col("type") == "date", 1).otherwise(0)).alias("date"))
    fields = captions.join(params, "key", "left").select(
        "key", "map_key",
        (1 - F.coalesce(F.col("nonedit"), F.lit(0))).cast("int").alias("editable"),
        F.coalesce(F.col("boolean"), F.lit(0)).cast("int").alias("boolean"),
        F.coalesce(F.col("list"), F.lit(0)).cast("int").alias("list"),
        F.coalesce(F.col("date"), F.lit(0)).cast("int").alias("date"))
    return bounded_broadcast(fields)


def carriage_record_card(carriages: DataFrame, code_dictionary: DataFrame) -> DataFrame:
    """Editable record card of every carriage: captioned fields with value and editing flags."""
    kv = carriage_key_values(carriages)
    return kv.join(card_fields(code_dictionary), "key").select(
        "carriage_code", "ordinal", "key", "map_key",
        F.concat(F.col("key"), F.lit("_text")).alias("key_text"),
        "value", "editable", "boolean", "list", "date")


def value_lists(carriages: DataFrame, code_dictionary: DataFrame) -> DataFrame:
    """Choice lists: dictionary lists, distinct register values, one blank choice per list."""
    spark = carriages.sparkSession
    listed = code_dictionary.where(F.col("block") == "list").select(
        F.col("type").alias("key"), F.col("value"))
    seen = carriages.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("key"), F.col(c).alias("value")) for c in ("model", "caliber", "capacity")
    ]))).where(F.col("value").isNotNull()).distinct()
    blanks = spark.createDataFrame([(k, "") for k in ("model", "caliber", "capacity", "owner", "type")],
                                   "key string, value string")
    return listed.unionByName(seen).unionByName(blanks)


def _latest_edits(edits: DataFrame) -> DataFrame:
    """Winning edit per (carriage, editable field): latest time, then greatest value (NULL lowest)."""
    e = edits.where(F.col("field").isin(*EDITABLE_FIELDS)).dropDuplicates()
    win = F.max(F.struct(F.col("edited_at"), F.col("value").isNotNull().alias("nn"), F.col("value")))
    return e.groupBy("carriage_code", "field").agg(
        win["value"].alias("value"), F.count(F.lit(1)).alias("n"), F.max("edited_at").alias("at"))


def carriage_edits_latest(edits: DataFrame) -> DataFrame:
    """One row per edited carriage holding the latest edited value of each field."""
    latest = _latest_edits(edits)
    wide = latest.groupBy("carriage_code").agg(
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in EDITABLE_FIELDS],
        F.sum("n").alias("edits"), F.max("at").alias("last_edited_at"))
    return wide.select("carriage_code", *EDITABLE_FIELDS, F.col("edits").cast("bigint"),
                       "last_edited_at")


def carriage_edits_apply(carriages: DataFrame, edits: DataFrame) -> DataFrame:
    """Register after applying an edit batch as a keyed upsert (full outer join on carriage_code).

    A winning blank value clears the field; ``is_ignored`` stores the leading
    integer of the value.  Carriages only known from edits are inserted.
    """
    latest = _latest_edits(edits)
    changes = latest.groupBy("carriage_code").agg(*[
        F.max(F.when(F.col("field") == f, F.struct(F.lit(True).alias("set"), F.col("value").alias("v"))))
        .alias(f"__e_{f}") for f in EDITABLE_FIELDS])
    joined = carriages.join(changes, "carriage_code", "full_outer")
    cols = [F.col("carriage_code")]
    for f in EDITABLE_FIELDS:
        e = F.col(f"__e_{f}")
        new = F.when(blank(e["v"]), F.lit(None).cast("string")).otherwise(e["v"])
        if f == "is_ignored":
            new = lead_int(new).try_cast("int")
        cols.append(F.when(e.isNotNull(), new).otherwise(F.col(f)).cast(
            "int" if f == "is_ignored" else "string").alias(f))
    return joined.select(*cols)


def new_carriages(visits: DataFrame, carriages: DataFrame) -> DataFrame:
    """Carriages with visits but no register row, with their visit counts."""
    counts = visits.groupBy("carriage_code").agg(F.count(F.lit(1)).alias("visits"))
    return counts.join(carriages.select("carriage_code"), "carriage_code", "left_anti")


def unknown_sites(visits: DataFrame, factories: DataFrame) -> DataFrame:
    """Site codes used by visits that the site register lacks, with counts and spellings."""
    known = site_names(factories).select("site_code")
    coded = visits.select(lead_int("factory").alias("site_code"), "factory") \
        .where(F.col("site_code").isNotNull())
    # partial aggregate per (code, spelling) before the per-code aggregate
    per_text = coded.groupBy("site_code", "factory").agg(F.count(F.lit(1)).alias("n"))
    agg = per_text.groupBy("site_code").agg(
        F.sum("n").alias("visits"),
        F.array_sort(F.collect_list("factory")).alias("spellings"))
    return agg.join(known, "site_code", "left_anti").select(
        "site_code", F.col("visits").cast("bigint"), "spellings")


def carriage_rank(carriages: DataFrame) -> DataFrame:
    """Rank of each shown carriage: number of shown carriages with a code not above its own."""
    shown = carriages.where(F.col("is_ignored") == 0).select("carriage_code")
    return global_rank(shown, "carriage_code", "rank")


def visit_decode(visits: DataFrame, factories: DataFrame, code_dictionary: DataFrame) -> DataFrame:
    """Work type and site names of every visit, codes matched as integers."""
    v = visits.select("order_number", "repair_type", "factory")
    return decode_visits(v, factories, code_dictionary).select(
        "order_number", "repair_type_name", "factory_name",
        padded_code("factory").alias("site_code"))


def site_activity_by_year(visits: DataFrame, factories: DataFrame,
                          code_dictionary: DataFrame) -> DataFrame:
    """Visits and distinct carriages per site, calendar year and work type, with names."""
    v = visits.where(F.col("repair_date_iso").isNotNull()).select(
        lead_int("factory").alias("site_code"), F.year("repair_date_iso").alias("year"),
        lead_int("repair_type").alias("repair_type"), "carriage_code")
    # one row per (site, year, type, carriage) first: the distinct count then needs no big state
    per_carriage = v.groupBy("site_code", "year", "repair_type", "carriage_code").agg(
        F.count(F.lit(1)).alias("n"))
    agg = per_carriage.groupBy("site_code", "year", "repair_type").agg(
        F.sum("n").alias("visits"), F.count(F.lit(1)).alias("carriages"))
    sites = site_names(factories, trim=True)
    types = repair_type_names(code_dictionary)
    out = (agg.join(sites, "site_code", "left")
           .join(types, agg["repair_type"] == types["type_code"], "left"))
    return out.select("site_code", "year", "repair_type", F.col("site_name").alias("factory_name"),
                      "repair_type_name", F.col("visits").cast("bigint"),
                      F.col("carriages").cast("bigint"))


def carriage_visit_history(visits: DataFrame, factories: DataFrame, code_dictionary: DataFrame,
                           carriage: int) -> DataFrame:
    """Complete visit history of one carriage with numbers, names, change codes and scores.

    Codes depend only on the carriage's own visits, so the history is filtered
    to that carriage before the analysis runs (the filter reaches the scan).
    """
    from wheelyard.operators.changes import analyse_visits
    from wheelyard.config import SLOTS
    mine = visits.where(F.col("carriage_code") == F.lit(carriage))
    a = analyse_visits(mine)
    decoded = decode_visits(mine.select("order_number", "repair_date_iso", "repair_type", "factory"),
                            factories, code_dictionary)
    rows = a.select("order_number", "visit_no", F.inline(F.array(*[
        F.struct(F.lit(s.name).alias("slot"), F.col(s.name).alias("serial"),
                 F.col(f"{s.name}_action").alias("action"), F.col(f"{s.name}_err").alias("err"))
        for s in SLOTS])))
    return rows.join(decoded, "order_number").select(
        "order_number", "visit_no", "repair_date_iso", "repair_type_name", "factory_name",
        "slot", "serial", "action", "err")

