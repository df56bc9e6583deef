"""Sheet intake: parse inspection sheets into visit rows and check them against the registers.

A sheet arrives as rows (source_file, id, a..e).  Labels in column ``a`` are
recognised by the patterns of the mapping table; values sit in ``c``/``d``.
Everything here groups or joins by ``source_file`` (a sheet has a bounded
number of rows), so the work spreads over files and no carriage, however
frequent, is gathered in one task.  Row ranges ("the rows between two
markers") are found with range-framed window functions over a file instead
of range joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wheelyard.functions.dims import bounded_broadcast, matches, pattern_rows
from wheelyard.functions.exprs import lead_int, padded_code, paren_code
from wheelyard.operators.sequence import rank_distinct

# Keys the loader needs in the mapping table.
REQUIRED_KEYS = (
    "carriage_data", "inquiry_tag_#0", "inquiry_tag_#1", "inquiry_tag_#2", "repair_work_type",
    "repair_work_factory", "repair_work_date", "inquiry_tag_truck", "axis_block", "frame_block",
    "beam_block", "axis_year", "axis_number", "axis_manufacturer", "right_wheel_rim",
    "left_wheel_rim", "right_wheel_ridge", "left_wheel_ridge", "beam_year", "beam_number",
    "beam_manufacturer", "frame_year", "frame_number", "frame_manufacturer",
)
AXIS_KEYS = ("axis_year", "axis_number", "axis_manufacturer", "right_wheel_rim", "left_wheel_rim",
             "right_wheel_ridge", "left_wheel_ridge")
RIM_KEYS = ("right_wheel_rim", "left_wheel_rim", "right_wheel_ridge", "left_wheel_ridge")
BEAM_KEYS = ("beam_year", "beam_number", "beam_manufacturer")
FRAME_KEYS = ("frame_year", "frame_number", "frame_manufacturer")

# The 46 component parameters of a wide intake row, in column order.
WIDE_PARAMS = (
    *[f"{k}{t}{s}" for t in ("1", "2") for s in ("1", "2") for k in AXIS_KEYS],
    *[f"beam{t}_{p}" for t in ("1", "2") for p in ("year", "number", "manufacturer")],
    *[f"{side}_frame{t}_{p}" for t in ("1", "2") for side in ("left", "right")
      for p in ("year", "number", "manufacturer")],
)
HEADER_COLUMNS = ("source_file", "inquiry_date", "carriage_number", "carriage_build_year",
                  "last_maintenance_type", "last_maintenance_type_name", "last_maintenance_date",
                  "last_maintenance_factory", "last_maintenance_factory_name")
VISIT_KEY = ("carriage_number", "last_maintenance_date", "__type", "__site")

def _file():
    """Rows of one sheet in row order."""
    return Window.partitionBy("source_file").orderBy("id")


def _before(frame_end: int = -1):
    return _file().rangeBetween(Window.unboundedPreceding, frame_end)


def _after(frame_start: int = 1):
    return _file().rangeBetween(frame_start, Window.unboundedFollowing)


def _same_id():
    return _file().rangeBetween(0, 0)


# --- reading ------------------------------------------------------------------

def sheet_scan(cells: DataFrame) -> DataFrame:
    """Sheet rows as a load sees them: the latest delivery of each file, one row per file row.

    Rows of one (source_file, id) that differ keep the greatest (a, b, c, d, e),
    NULL lowest; identical repeated rows collapse.
    """
    latest = cells.groupBy(F.col("source_file").alias("__f")).agg(F.max("file_mtime").alias("__m"))
    kept = cells.join(latest, (F.col("source_file") == F.col("__f")) & (F.col("file_mtime") == F.col("__m")))
    best = F.max(F.struct(*[F.struct(F.col(c).isNotNull().alias("nn"), F.col(c).alias("v")).alias(c)
                            for c in ("a", "b", "c", "d", "e")]))
    agg = kept.groupBy("source_file", "id", "file_mtime").agg(best.alias("r"))
    return agg.select("source_file", "id", *[F.col(f"r.{c}.v").alias(c) for c in ("a", "b", "c", "d", "e")],
                      "file_mtime")


def distinct_rows(cells: DataFrame) -> DataFrame:
    """Sheet rows with identical repeats (same file, row number and cells) removed."""
    return cells.select("source_file", "id", "a", "b", "c", "d", "e").distinct()


# --- header -------------------------------------------------------------------

def sheet_asset_ids(cells: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """(source_file, carriage_number) from the carriage label rows (trailing digits of the label)."""
    rows = cells.where(matches(F.col("a"), patterns, "carriage_data"))
    num = F.regexp_extract(F.col("a"), r"([0-9]+)$", 1)
    return rows.select("source_file", num.alias("carriage_number")) \
        .where(F.col("carriage_number") != "").distinct()


def _strip_code(c: Column) -> Column:
    """Text without its trailing run of digits, spaces and parentheses ('Depot repair (1)' -> 'Depot repair')."""
    return F.regexp_replace(c, r"[0-9)( ]+$", "")


def sheet_sections(cells: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Work type, site and date of both header sections of every sheet, plus the inquiry date.

    Section s lies between consecutive rows tagged by part s or part s + 1;
    inside, type, site and date rows are picked by their labels.  Every
    combination of a type, a site and a date row (date optional) gives a row.

    One window pass over each sheet marks the rows; one aggregate on the same
    partitioning gathers a sheet's few header rows; the combinations are
    generated without a further shuffle.
    """
    a = F.col("a")
    tag = {k: matches(a, patterns, f"inquiry_tag_#{k}") for k in (0, 1, 2)}
    cols = []
    for s in (1, 2):
        t = tag[s - 1] | tag[s]
        cols += [
            F.max(F.when(t, F.col("id"))).over(_before()).alias(f"prev{s}"),
            F.min(F.when(t, F.col("id"))).over(_after()).alias(f"next{s}"),
            F.max(t.cast("int")).over(_same_id()).alias(f"tagged{s}"),
        ]
    marked = cells.select("source_file", "id", "a", "c",
                          matches(a, patterns, "repair_work_type").alias("is_type"),
                          matches(a, patterns, "repair_work_factory").alias("is_site"),
                          matches(a, patterns, "repair_work_date").alias("is_date"), *cols)
    aggs = [F.collect_list(F.when(F.col("id") == 1, F.struct(
        F.regexp_substr(F.col("a"), F.lit(r"\S+")).alias("v")))).alias("first_rows")]
    for s in (1, 2):
        inside = (F.col(f"prev{s}").isNotNull() & F.col(f"next{s}").isNotNull()
                  & (F.col(f"tagged{s}") == 0))
        for kind in ("type", "site", "date"):
            aggs.append(F.collect_list(F.when(inside & F.col(f"is_{kind}"), F.struct(F.col("c").alias("v"))))
                        .alias(f"{kind}{s}"))
    per_file = marked.groupBy("source_file").agg(*aggs)
    both = per_file.select("source_file", "first_rows", F.inline(F.array(*[
        F.struct(F.lit(s).alias("section"), F.col(f"type{s}").alias("types"),
                 F.col(f"site{s}").alias("sites"), F.col(f"date{s}").alias("dates")) for s in (1, 2)])))
    combos = (both.select("source_file", "section", "first_rows", "sites", "dates", F.explode("types").alias("t"))
              .select("source_file", "section", "first_rows", "dates", "t", F.explode("sites").alias("st"))
              .select("source_file", "section", "first_rows", "t", "st", F.explode_outer("dates").alias("dt"))
              .select("source_file", "section", "t", "st", "dt", F.explode("first_rows").alias("r1")))
    type_c, site_c = F.col("t.v"), F.col("st.v")
    return combos.select(
        "source_file", "section",
        _strip_code(type_c).alias("repair_type"),
        F.substring(F.concat(F.lit("00"), F.regexp_substr(type_c, F.lit("[0-9]+"))), -2, 2)
        .alias("repair_type_id"),
        F.col("dt.v").alias("repair_date"),
        _strip_code(site_c).alias("factory_name"),
        paren_code(site_c).alias("factory_id"),
        F.col("r1.v").alias("inquiry_date"))


SECTION_COLUMNS = ("source_file", "repair_type", "repair_type_id", "repair_date", "factory_name",
                   "factory_id", "inquiry_date")


def _int_sql(x: str) -> str:
    """SQL text of the leading-integer rule (see ``lead_int``) for use inside lambdas."""
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE coalesce(try_cast(regexp_extract({x}, "
            f"'^\\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) END")


def section_reconcile(sections: DataFrame) -> DataFrame:
    """Accepted header rows of sheets whose sections agree (or are confirmed later), and rejected files.

    A sheet has a handful of section rows; they are gathered per file and the
    rules run as array expressions, so the sections are read once.
    """
    row = F.struct("section", *SECTION_COLUMNS[1:])
    per_file = sections.groupBy("source_file").agg(F.collect_list(row).alias("rows"))
    s1 = "filter(rows, r -> r.section = 1)"
    s2 = "filter(rows, r -> r.section = 2)"
    # NULL never matches: every comparison is made two-valued before exists()
    agree = (f"exists({s1}, x -> exists({s2}, y -> coalesce(x.repair_date = y.repair_date "
             f"AND {_int_sql('x.factory_id')} = {_int_sql('y.factory_id')}, false)))")
    later = f"exists({s2}, y -> coalesce({_int_sql('y.repair_type_id')} = 5, false))"
    fields = ", ".join(f"'{c}', x.{c}" for c in SECTION_COLUMNS[1:])
    plain = (f"transform(filter({s1}, x -> coalesce({_int_sql('x.repair_type_id')} NOT IN (0, 5), false)), "
             f"x -> named_struct({fields}))")
    confirmed = (f"flatten(transform(filter({s2}, y -> coalesce({_int_sql('y.repair_type_id')} = 5, false)), "
                 f"y -> transform(filter({s1}, x -> x.repair_date IS NULL), x -> named_struct("
                 f"'repair_type', y.repair_type, 'repair_type_id', y.repair_type_id, "
                 f"'repair_date', y.repair_date, 'factory_name', x.factory_name, "
                 f"'factory_id', x.factory_id, 'inquiry_date', x.inquiry_date))))")
    judged = per_file.select("source_file", F.expr(f"({agree}) OR ({later})").alias("kept"),
                             F.expr(f"concat({plain}, {confirmed})").alias("accepted"))
    accepted = judged.where("kept").select("source_file", F.explode("accepted").alias("a")).select(
        F.lit("accepted").alias("status"), "source_file", *[F.col(f"a.{c}").alias(c) for c in SECTION_COLUMNS[1:]])
    nulls = [F.lit(None).cast("string").alias(c) for c in SECTION_COLUMNS[1:]]
    rejected = judged.where(~F.col("kept")).select(F.lit("rejected").alias("status"), "source_file", *nulls)
    return accepted.unionByName(rejected)


def intake_headers(reconciled: DataFrame, asset_ids: DataFrame) -> DataFrame:
    """Intake header per accepted header row and carriage number of the same sheet."""
    acc = reconciled.where(F.col("status") == "accepted")
    return acc.join(asset_ids, "source_file").select(
        "source_file", "inquiry_date", "carriage_number",
        F.lit(0).cast("int").alias("carriage_build_year"),
        F.col("repair_type_id").alias("last_maintenance_type"),
        F.col("repair_type").alias("last_maintenance_type_name"),
        F.col("repair_date").alias("last_maintenance_date"),
        F.col("factory_id").alias("last_maintenance_factory"),
        F.col("factory_name").alias("last_maintenance_factory_name"))


# --- component blocks and parameters ------------------------------------------

def sheet_blocks(cells: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Component blocks of each truck with the row range each block covers."""
    rows = distinct_rows(cells)
    a = F.col("a")
    is_truck = matches(a, patterns, "inquiry_tag_truck")
    is_block = F.coalesce(a.rlike(r"^[124]\."), F.lit(False))
    marked = rows.select(
        "source_file", "id", "a", is_truck.alias("is_truck"), is_block.alias("is_block"),
        F.max(F.when(is_truck, F.col("id"))).over(_before(0)).alias("truck_id"),
        F.min(F.when(is_block, F.col("id"))).over(_after()).alias("next_block"))
    trucks = marked.where("is_truck").select(
        F.col("source_file").alias("t_file"), F.col("id").alias("t_id"),
        F.regexp_substr(F.col("a"), F.lit("[0-9]{2}")).alias("truck"))
    blocks = marked.where("is_block")
    kind = (F.when(matches(a, patterns, "axis_block"), F.lit("axis"))
            .when(matches(a, patterns, "frame_block"), F.lit("frame"))
            .when(matches(a, patterns, "beam_block"), F.lit("beam")))
    joined = blocks.join(trucks, (F.col("source_file") == F.col("t_file")) & (F.col("truck_id") == F.col("t_id")))
    return joined.select("source_file", "truck", kind.alias("block_type"),
                         F.col("id").alias("id_start"), (F.col("next_block") - 1).alias("id_finish"))


def _block_rows(cells: DataFrame, blocks: DataFrame, block_type: str) -> DataFrame:
    """Sheet rows inside blocks of one type (inclusive range), with the block's truck."""
    b = blocks.where(F.col("block_type") == block_type).select(
        F.col("source_file").alias("b_file"), "truck", "id_start", "id_finish")
    cond = ((F.col("source_file") == F.col("b_file")) & (F.col("id") >= F.col("id_start"))
            & (F.col("id_finish").isNull() | (F.col("id") <= F.col("id_finish"))))
    return cells.join(b, cond).select("source_file", "id", "a", "c", "d", "truck")


def _first_key(patterns: dict[str, str], keys: tuple[str, ...]) -> Column:
    out = None
    for k in keys:
        cond = matches(F.col("a"), patterns, k)
        out = F.when(cond, F.lit(k)) if out is None else out.when(cond, F.lit(k))
    return out


def _fixed(key: Column, value: Column, maker_keys: tuple[str, ...], rim_keys: tuple[str, ...] = ()) -> Column:
    two = F.substring(value, 1, 2)
    fixed = F.when(key.isin(*maker_keys), paren_code(value))
    if rim_keys:
        fixed = fixed.when(key.isin(*rim_keys), F.when(two.rlike("^[0-9]{2}$"), two))
    return fixed.otherwise(value)


def wheelset_params(cells: DataFrame, patterns: dict[str, str],
                    blocks: DataFrame | None = None) -> DataFrame:
    """Wheel-set parameters per axle side from wheel-set blocks."""
    blocks = blocks if blocks is not None else sheet_blocks(cells, patterns)
    rows = _block_rows(cells, blocks, "axis").withColumn("key", _first_key(patterns, AXIS_KEYS)) \
        .where(F.col("key").isNotNull())
    sides = rows.select("source_file", "id", "key", "truck", F.inline(F.array(
        F.struct(F.lit("1").alias("side"), F.col("c").alias("raw")),
        F.struct(F.lit("2").alias("side"), F.col("d").alias("raw")))))
    value = F.trim(F.col("raw"))
    return sides.select(
        "source_file", "id",
        F.concat(F.col("key"), F.substring(F.col("truck"), -1, 1), F.col("side")).alias("param"),
        value.alias("value"),
        _fixed(F.col("key"), value, ("axis_manufacturer",), RIM_KEYS).alias("fixed_value"))


def beam_params(cells: DataFrame, patterns: dict[str, str],
                blocks: DataFrame | None = None) -> DataFrame:
    """Beam parameters per truck from beam blocks (column c only)."""
    blocks = blocks if blocks is not None else sheet_blocks(cells, patterns)
    rows = _block_rows(cells, blocks, "beam").withColumn("key", _first_key(patterns, BEAM_KEYS)) \
        .where(F.col("key").isNotNull())
    value = F.trim(F.col("c"))
    return rows.select(
        "source_file", "id",
        F.concat(F.lit("beam"), F.substring(F.col("truck"), -1, 1), F.lit("_"),
                 F.substring_index(F.col("key"), "_", -1)).alias("param"),
        value.alias("value"),
        _fixed(F.col("key"), value, ("beam_manufacturer",)).alias("fixed_value"))


def frame_params(cells: DataFrame, patterns: dict[str, str],
                 blocks: DataFrame | None = None) -> DataFrame:
    """Frame parameters (c = left, d = right frame), first row per parameter of a sheet."""
    blocks = blocks if blocks is not None else sheet_blocks(cells, patterns)
    rows = _block_rows(cells, blocks, "frame").withColumn("key", _first_key(patterns, FRAME_KEYS)) \
        .where(F.col("key").isNotNull())
    sides = rows.select("source_file", "id", "key", "truck", F.inline(F.array(
        F.struct(F.lit("left_frame").alias("side"), F.col("c").alias("raw")),
        F.struct(F.lit("right_frame").alias("side"), F.col("d").alias("raw")))))
    value = F.trim(F.col("raw"))
    cands = sides.select(
        "source_file", "id",
        F.concat(F.col("side"), F.substring(F.col("truck"), -1, 1), F.lit("_"),
                 F.substring_index(F.col("key"), "_", -1)).alias("param"),
        value.alias("value"),
        _fixed(F.col("key"), value, ("frame_manufacturer",)).alias("fixed_value"))
    first = cands.groupBy("source_file", "param").agg(F.min(F.struct(
        "id", F.col("value").isNotNull().alias("nn"), "value", "fixed_value")).alias("m"))
    return first.select("source_file", F.col("m.id").alias("id"), "param",
                        F.col("m.value").alias("value"), F.col("m.fixed_value").alias("fixed_value"))


def sheet_params_with_id(cells: DataFrame, patterns: dict[str, str], blocks: DataFrame | None = None) -> DataFrame:
    """Component parameters with the sheet row of each; ``blocks`` are the :func:`sheet_blocks`, if at hand."""
    blocks = blocks if blocks is not None else sheet_blocks(cells, patterns)
    parts = [wheelset_params(cells, patterns, blocks), beam_params(cells, patterns, blocks),
             frame_params(cells, patterns, blocks)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source_file", "id", "param",
                      F.coalesce(F.col("fixed_value"), F.lit("0")).alias("value"))


def sheet_params(cells: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """All component parameters of every sheet; missing values become '0'."""
    return sheet_params_with_id(cells, patterns).select("source_file", "param", "value")


def wide_intake(cells: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """One wide intake row per header row: header fields plus the 46 component parameters."""
    headers = intake_headers(section_reconcile(sheet_sections(cells, patterns)),
                             sheet_asset_ids(cells, patterns))
    return widen(headers, sheet_params_with_id(cells, patterns))


def widen(headers: DataFrame, params: DataFrame) -> DataFrame:
    """Header rows joined to their sheet's parameters pivoted into the 46 fixed columns."""
    params = params.where(F.col("param").isin(*WIDE_PARAMS))
    wide = params.groupBy("source_file").agg(*[
        F.min(F.when(F.col("param") == p, F.struct("id", F.col("value")))).alias(p) for p in WIDE_PARAMS])
    wide = wide.select("source_file", *[F.col(f"{p}.value").alias(p) for p in WIDE_PARAMS])
    return headers.join(wide, "source_file", "left").select(*HEADER_COLUMNS, *WIDE_PARAMS)


def mapping_check(mapping_rules: DataFrame, is_valid_pattern) -> DataFrame:
    """Problems of the label pattern table: missing or repeated keys and unusable patterns.

    ``is_valid_pattern(text) -> bool`` tells whether a pattern compiles for
    Spark's regular expressions; the table is small and fixed in size.
    """
    spark = mapping_rules.sparkSession
    text = F.col("initial")
    texts = pattern_rows(mapping_rules.select("initial").where(text.isNotNull() & (text != "")).distinct())
    broken = [r["initial"] for r in texts if not is_valid_pattern(r["initial"])]
    unusable = text.isNull() | (text == "") | text.isin(broken)
    keys = mapping_rules.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max(unusable).alias("bad"))
    required = spark.createDataFrame([(k,) for k in REQUIRED_KEYS], "key string")
    return (keys.where("n > 1").select("key", F.lit("duplicate").alias("problem"))
            .unionByName(keys.where("bad").select("key", F.lit("bad_pattern").alias("problem")))
            .unionByName(required.join(keys, "key", "left_anti").select("key", F.lit("missing").alias("problem"))))


def spark_pattern_check(spark):
    """Validity test of a pattern with Spark's own regular expression engine."""
    def check(p: str) -> bool:
        try:
            spark.range(1).select(F.lit("").rlike(p)).collect()
            return True
        except Exception:
            return False
    return check


# --- load steps -------------------------------------------------------------------

def already_loaded(wide: DataFrame, intake_log: DataFrame) -> DataFrame:
    """New sheets repeating a visit that the intake register already marks as loaded."""
    done = intake_log.where(F.col("performed") == 1).select(
        F.col("carriage_number").alias("k_num"), F.col("last_maintenance_date").alias("k_date"),
        lead_int("last_maintenance_type").alias("k_type"),
        lead_int("last_maintenance_factory").alias("k_site")).distinct()
    w = wide.select("source_file", "carriage_number", "last_maintenance_date",
                    lead_int("last_maintenance_type").alias("__type"),
                    lead_int("last_maintenance_factory").alias("__site"))
    cond = ((F.col("carriage_number") == F.col("k_num")) & (F.col("last_maintenance_date") == F.col("k_date"))
            & (F.col("__type") == F.col("k_type")) & (F.col("__site") == F.col("k_site")))
    return w.join(done, cond, "left_semi").select(
        "source_file", "carriage_number", "last_maintenance_date").distinct()


def duplicate_intake(wide: DataFrame, loaded: DataFrame) -> DataFrame:
    """Sheets describing the same visit: keep the greatest file name, exclude the others."""
    w = wide.join(loaded.select("source_file").distinct(), "source_file", "left_anti")
    keyed = w.select("source_file", "carriage_number", "last_maintenance_date",
                     lead_int("last_maintenance_type").alias("__type"),
                     lead_int("last_maintenance_factory").alias("__site")).distinct()
    # undated sheets of a busy carriage share one key: only their greatest name is gathered
    kept = keyed.groupBy(*[F.col(c).alias(f"k_{c}") for c in VISIT_KEY]).agg(F.max("source_file").alias("kept_file"))
    same = [F.col(c).eqNullSafe(F.col(f"k_{c}")) for c in VISIT_KEY]
    return keyed.join(kept, [*same, F.col("source_file") != F.col("kept_file")]).select(
        "kept_file", F.col("source_file").alias("excluded_file"), "carriage_number",
        "last_maintenance_date").distinct()


def remaining_intake(wide: DataFrame, loaded: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Wide intake rows left after removing already loaded and excluded duplicate files."""
    gone = loaded.select("source_file").unionByName(
        duplicates.select(F.col("excluded_file").alias("source_file"))).distinct()
    return wide.join(gone, "source_file", "left_anti")


def order_number_assign(remaining: DataFrame, intake_log: DataFrame, visits: DataFrame | None = None) -> DataFrame:
    """New load numbers for the remaining files, after the register's highest number.

    With ``visits`` no number of the history is used again either: a visit may
    outlive its register entry.
    """
    taken = intake_log.select("order_number")
    if visits is not None:
        taken = taken.unionByName(visits.select("order_number"))
    top = taken.agg(F.max("order_number").alias("top")).first()["top"] or 0
    ranked = rank_distinct(remaining, "source_file", "__rank")
    return ranked.select("source_file", (F.lit(top) + F.col("__rank")).cast("bigint").alias("order_number"))


VISIT_OUTPUT = ("order_number", "carriage_code", "repair_date", "repair_date_iso", "repair_type", "factory")


def parse_sheet_date(c: Column) -> Column:
    """dd.mm.yyyy text as a date; NULL unless it is exactly that shape and a real date."""
    shaped = F.coalesce(c.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.lit(False))
    parsed = F.when(shaped, F.try_to_date(c, "dd.MM.yyyy"))
    return F.when(F.date_format(parsed, "dd.MM.yyyy") == c, parsed)


def _visit_columns() -> list[Column]:
    cols = []
    for t in ("1", "2"):
        for s in ("1", "2"):
            nn = t + s
            cols += [F.col(f"axis_number{nn}").alias(f"axis{nn}"),
                     F.col(f"axis_year{nn}").alias(f"axis_year{nn}"),
                     F.col(f"axis_manufacturer{nn}").alias(f"axis_manufacturer{nn}"),
                     lead_int(f"right_wheel_rim{nn}").try_cast("int").alias(f"r_rim{nn}"),
                     lead_int(f"left_wheel_rim{nn}").try_cast("int").alias(f"l_rim{nn}"),
                     lead_int(f"right_wheel_ridge{nn}").try_cast("int").alias(f"r_ridge{nn}"),
                     lead_int(f"left_wheel_ridge{nn}").try_cast("int").alias(f"l_ridge{nn}")]
    for t in ("1", "2"):
        cols += [F.col(f"right_frame{t}_number").alias(f"r_frame{t}"),
                 F.col(f"right_frame{t}_year").alias(f"r_frame{t}_year"),
                 F.col(f"right_frame{t}_manufacturer").alias(f"right_frame{t}_manufacturer"),
                 F.col(f"left_frame{t}_number").alias(f"l_frame{t}"),
                 F.col(f"left_frame{t}_year").alias(f"l_frame{t}_year"),
                 F.col(f"left_frame{t}_manufacturer").alias(f"left_frame{t}_manufacturer"),
                 F.col(f"beam{t}_number").alias(f"beam{t}"),
                 F.col(f"beam{t}_year").alias(f"beam{t}_year"),
                 F.col(f"beam{t}_manufacturer").alias(f"beam{t}_manufacturer")]
    return cols


# parameters of a sheet in the order of the visit columns that hold them
SHEET_VALUES = (
    *[f"{k}{t}{s}" for t in ("1", "2") for s in ("1", "2")
      for k in ("axis_number", "axis_year", "axis_manufacturer", "right_wheel_rim", "left_wheel_rim", "right_wheel_ridge", "left_wheel_ridge")],
    *[f"{part}_{k}" for t in ("1", "2") for part in (f"right_frame{t}", f"left_frame{t}", f"beam{t}")
      for k in ("number", "year", "manufacturer")],
)


def new_visits_with_file(remaining: DataFrame, numbers: DataFrame | None, visits: DataFrame) -> DataFrame:
    """Visit rows from the remaining intake that the history lacks (with their source file).

    Without ``numbers`` the load numbers stay NULL.
    """
    w = (remaining.join(numbers, "source_file") if numbers is not None
         else remaining.withColumn("order_number", F.lit(None).cast("bigint")))
    rows = w.select("source_file", "order_number",
                    lead_int("carriage_number").alias("carriage_code"),
                    F.col("last_maintenance_date").alias("repair_date"),
                    parse_sheet_date(F.col("last_maintenance_date")).alias("repair_date_iso"),
                    F.col("last_maintenance_type").alias("repair_type"),
                    F.col("last_maintenance_factory").alias("factory"),
                    *_visit_columns())
    known = visits.select(F.col("carriage_code").alias("h_code"), F.col("repair_date").alias("h_date"),
                          lead_int("repair_type").alias("h_type"),
                          lead_int("factory").alias("h_site")).distinct()
    cond = ((F.col("carriage_code") == F.col("h_code")) & (F.col("repair_date") == F.col("h_date"))
            & (lead_int("repair_type") == F.col("h_type")) & (lead_int("factory") == F.col("h_site")))
    return rows.join(known, cond, "left_anti")


def sheet_corrections(wide: DataFrame, visits: DataFrame) -> DataFrame:
    """Component values of sheets that differ from those of the stored visit that the sheet repeats.

    A value that the sheet lacks (null or '0') never differs.  Values are compared as text.
    """
    columns = _visit_columns()
    names = [c for c in visits.columns if c not in VISIT_OUTPUT and c in wide.select(*columns).columns]
    sources = dict(zip(wide.select(*columns).columns, SHEET_VALUES))
    sheet = wide.select(
        "source_file", lead_int("carriage_number").alias("carriage_code"), F.col("last_maintenance_date").alias("repair_date"),
        lead_int("last_maintenance_type").alias("type"), lead_int("last_maintenance_factory").alias("site"),
        F.struct(*columns).alias("new"), F.struct(*[(F.coalesce(F.col(sources[n]), F.lit("0")) != "0").alias(n) for n in names]).alias("given"))
    stored = visits.select("carriage_code", "repair_date", lead_int("repair_type").alias("type"), lead_int("factory").alias("site"),
                           "order_number", F.struct(*names).alias("old"))
    # sheets are few beside the history: it is cut to their carriages before rows meet
    pairs = stored.join(sheet.distinct(), ["carriage_code", "repair_date", "type", "site"])
    values = F.array(*[F.when(F.col(f"given.{n}") & ~F.col(f"old.{n}").eqNullSafe(F.col(f"new.{n}")), F.struct(
        F.lit(n).alias("column_name"), F.col(f"old.{n}").cast("string").alias("stored_value"),
        F.col(f"new.{n}").cast("string").alias("sheet_value"))) for n in names])
    return pairs.select("source_file", "order_number", F.inline(F.filter(values, lambda v: v.isNotNull()))).distinct()


def new_factories(remaining: DataFrame, factories: DataFrame) -> DataFrame:
    """Site codes of the new intake that the site register lacks, with a name."""
    known = factories.select(lead_int("factory_code").alias("site")).where(F.col("site").isNotNull()).distinct()
    rows = remaining.select(lead_int("last_maintenance_factory").alias("site"),
                            padded_code("last_maintenance_factory").alias("factory_code"),
                            F.col("last_maintenance_factory_name").alias("name")) \
        .where(F.col("site").isNotNull())
    new = rows.join(bounded_broadcast(known), "site", "left_anti")
    return new.groupBy("site").agg(F.min("factory_code").alias("factory_code"),
                                   F.min("name").alias("factory_name")).drop("site")


def load_outcome_log(reconciled: DataFrame, asset_ids: DataFrame, loaded: DataFrame,
                     duplicates: DataFrame, visits_with_file: DataFrame) -> DataFrame:
    """Structured log of one load: rejected, already loaded, duplicate and loaded files."""
    def row(level, event, file, number, date):
        return [F.lit(level).alias("level"), F.lit(event).alias("event"), file.alias("source_file"),
                number.alias("carriage_number"), date.alias("repair_date")]
    null = F.lit(None).cast("string")
    rejected = reconciled.where(F.col("status") == "rejected").select("source_file") \
        .join(asset_ids, "source_file", "left") \
        .select(*row("error", "rejected", F.col("source_file"), F.col("carriage_number"), null))
    already = loaded.select(*row("warning", "already_loaded", F.col("source_file"),
                                 F.col("carriage_number"), F.col("last_maintenance_date")))
    dup = duplicates.select(*row("warning", "duplicate", F.col("excluded_file"),
                                 F.col("carriage_number"), F.col("last_maintenance_date")))
    ok = visits_with_file.select(*row("info", "loaded", F.col("source_file"),
                                      F.col("carriage_code").cast("string"), F.col("repair_date")))
    nothing = (visits_with_file.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0)
               .select(*row("info", "nothing_to_load", null, null, null)))
    return rejected.unionByName(already).unionByName(dup).unionByName(ok).unionByName(nothing).distinct()


def _history_keys(visits: DataFrame) -> DataFrame:
    return visits.select(F.col("carriage_code").alias("h_code"), F.col("repair_date").alias("h_date"),
                         lead_int("repair_type").alias("h_type"),
                         lead_int("factory").alias("h_site")).distinct()


def _intake_match(intake_log: DataFrame) -> Column:
    return ((lead_int("carriage_number") == F.col("h_code"))
            & (F.col("last_maintenance_date") == F.col("h_date"))
            & (lead_int("last_maintenance_factory") == F.col("h_site"))
            & (lead_int("last_maintenance_type") == F.col("h_type")))


def intake_performed_flags(intake_log: DataFrame, visits: DataFrame) -> DataFrame:
    """Intake register flags: performed becomes 1 where the described visit is in the history."""
    found = intake_log.join(_history_keys(visits), _intake_match(intake_log), "left_semi") \
        .select(F.col("order_number").alias("f_order")).distinct()
    flagged = intake_log.join(found, F.col("order_number") == F.col("f_order"), "left")
    return flagged.select("order_number", F.when((F.col("performed") == 0) & F.col("f_order").isNotNull(), 1)
                          .otherwise(F.col("performed")).cast("int").alias("performed"))


def stale_entries(intake_log: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Register entries that a load drops: never performed, or of a sheet now excluded as a duplicate."""
    excluded = duplicates.select(F.col("excluded_file").alias("x_file"), F.lit(True).alias("x")).distinct()
    marked = intake_log.join(excluded, F.col("source_file") == F.col("x_file"), "left")
    return marked.where((F.col("performed") == 0) | F.col("x").isNotNull()).select(*intake_log.columns)


def register_entries(remaining: DataFrame, numbers: DataFrame, history: DataFrame) -> DataFrame:
    """New register entries: headers of the sheets whose load number the extended history holds.

    ``performed`` is 1 where the history has the described visit.
    """
    header = remaining.select(*HEADER_COLUMNS).join(numbers, "source_file")
    held = header.join(history.select("order_number").distinct(), "order_number", "left_semi")
    found = _history_keys(history).withColumn("found", F.lit(1))
    return held.join(found, _intake_match(held), "left").select(
        "order_number", *HEADER_COLUMNS, F.coalesce("found", F.lit(0)).cast("int").alias("performed"))


def unperformed_intake(intake_log: DataFrame, visits: DataFrame) -> DataFrame:
    """Register entries never loaded and with no matching visit in the history."""
    pending = intake_log.where(~(F.col("performed") == 1) | F.col("performed").isNull())
    return pending.join(_history_keys(visits), _intake_match(intake_log), "left_anti").select(
        "order_number", "source_file", "carriage_number", "last_maintenance_date")


def sheet_file_status(cells: DataFrame, asset_ids: DataFrame, reconciled: DataFrame,
                      loaded: DataFrame, duplicates: DataFrame) -> DataFrame:
    """One load status per delivered file, the first of: no_carriage, rejected, no_header,
    already_loaded, duplicate, ready."""
    files = cells.select("source_file").distinct()
    ids = asset_ids.groupBy("source_file").agg(F.min("carriage_number").alias("carriage_number"))
    rej = reconciled.where(F.col("status") == "rejected").select(
        F.col("source_file").alias("rej")).distinct()
    acc = reconciled.where(F.col("status") == "accepted").select(
        F.col("source_file").alias("acc")).distinct()
    ld = loaded.select(F.col("source_file").alias("ld")).distinct()
    dup = duplicates.select(F.col("excluded_file").alias("dup")).distinct()
    j = (files.join(ids, "source_file", "left")
         .join(rej, F.col("source_file") == F.col("rej"), "left")
         .join(acc, F.col("source_file") == F.col("acc"), "left")
         .join(ld, F.col("source_file") == F.col("ld"), "left")
         .join(dup, F.col("source_file") == F.col("dup"), "left"))
    status = (F.when(F.col("carriage_number").isNull(), "no_carriage")
              .when(F.col("rej").isNotNull(), "rejected")
              .when(F.col("acc").isNull(), "no_header")
              .when(F.col("ld").isNotNull(), "already_loaded")
              .when(F.col("dup").isNotNull(), "duplicate")
              .otherwise("ready"))
    return j.select("source_file", status.alias("status"), "carriage_number")

