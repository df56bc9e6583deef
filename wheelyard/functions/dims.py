"""Small dimension lookups: work-type names, site names, label patterns.

``factories``, ``mapping_rules`` and ``code_dictionary`` are fixed-size
registers.  They are broadcast only after their row count has been checked
against a bound; a larger table is joined with an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wheelyard.functions.exprs import lead_int

# Row bound under which a lookup table is broadcast to every task.
BROADCAST_ROWS = 100_000

# label patterns become literals of the plan, so their table has to be small
MOST_PATTERNS = 10_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else leave it to a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def shown_carriages(carriages: DataFrame, *cols: str) -> DataFrame:
    """Register rows of carriages shown in reports (``is_ignored`` = 0) with ``cols``.

    Joined to visit-level data on carriage_code, where one carriage may hold
    a large share of the rows: broadcast when the register is small enough
    (checked), else left to a shuffle join whose skewed partitions AQE splits.
    """
    shown = carriages.where(F.col("is_ignored") == 0).select("carriage_code", *cols)
    return bounded_broadcast(shown)


def repair_type_names(code_dictionary: DataFrame) -> DataFrame:
    """(type_code bigint, repair_type_name) from the 'repair_type' block.

    Several dictionary rows may share a code after integer conversion; the
    smallest name is kept so that decoding never multiplies rows.
    """
    names = (code_dictionary.where(F.col("block") == "repair_type")
             .select(lead_int("key").alias("type_code"), F.col("value").alias("repair_type_name"))
             .where(F.col("type_code").isNotNull())
             .groupBy("type_code").agg(F.min("repair_type_name").alias("repair_type_name")))
    return bounded_broadcast(names)


def site_names(factories: DataFrame, trim: bool = False) -> DataFrame:
    """(site_code bigint, site_name) from the site register, one row per integer code.

    Codes are compared as integers, so '0123' and '123' are one site.  When
    two register rows share an integer code the smallest non-null name wins.
    """
    name = F.col("factory_name")
    if trim:
        name = F.regexp_replace(name, r"^\s+|\s+$", "")
    names = (factories.select(lead_int("factory_code").alias("site_code"), name.alias("site_name"))
             .where(F.col("site_code").isNotNull())
             .groupBy("site_code").agg(F.min("site_name").alias("site_name")))
    return bounded_broadcast(names)


def decode_visits(visits: DataFrame, factories: DataFrame, code_dictionary: DataFrame,
                  type_col: str = "repair_type", site_col: str = "factory") -> DataFrame:
    """Add ``repair_type_name`` and ``factory_name`` to visit rows.

    The type name comes from the dictionary by integer code; the site name
    from the register by integer code, falling back to the visit's own site
    text when the code is unknown or the register has no name.
    """
    types = repair_type_names(code_dictionary)
    sites = site_names(factories)
    out = (visits
           .withColumn("__type_code", lead_int(type_col))
           .withColumn("__site_code", lead_int(site_col))
           .join(types, F.col("__type_code") == types["type_code"], "left")
           .join(sites, F.col("__site_code") == sites["site_code"], "left"))
    return (out.withColumn("factory_name", F.coalesce(F.col("site_name"), F.col(site_col)))
            .drop("__type_code", "__site_code", "type_code", "site_code", "site_name"))


def pattern_rows(rules: DataFrame) -> list:
    """All rows of a pattern table on the driver; a table too large for that is an error, never cut."""
    rows = rules.limit(MOST_PATTERNS + 1).collect()
    if len(rows) > MOST_PATTERNS:
        raise ValueError(f"the label pattern table has more than {MOST_PATTERNS} rows")
    return rows


def mapping_patterns(mapping_rules: DataFrame) -> dict[str, str]:
    """Label patterns by key.

    The table is a fixed-size parameter table (checked by ``mapping_check``
    before a load); it is read once so that every pattern becomes a literal
    that Spark compiles once per task.
    """
    rows = pattern_rows(mapping_rules.select("key", "initial"))
    out: dict[str, str] = {}
    for r in rows:
        if r["key"] is not None and r["initial"] is not None and r["key"] not in out:
            out[r["key"]] = r["initial"]
    return out


def matches(c: Column, patterns: dict[str, str], key: str) -> Column:
    """``c`` matches the pattern of ``key`` (search semantics; NULL text never matches)."""
    pat = patterns.get(key)
    if pat is None:
        return F.lit(False)
    return F.coalesce(c.rlike(pat), F.lit(False))
