"""Harmonisation of landed time series into place, date and value rows.

A landed series run is a set of per-series CSV files (``values/<CODE>.csv``)
listed in the file inventory, whose data lines sit in one long line table.
The operators here work on whole tables: every series, level and slice is a
row, never a driver-side loop.

Level policies:

* ``compat`` (default): a file with a single level is national, whatever its
  rows say; a multi-level file keeps only its state and municipal rows.
* ``by_level``: every line is routed by its own level, so the national rows of
  multi-level files are kept too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.functions.text import match_key, territory_key, variable_id
from statlake.operators.joins import kept, measured
from statlake.sources.snapshots import finished

SERIES_SOURCE = "series"
STATE_LEVEL = "Estados"
CITY_LEVEL = "Municípios"
NATIONAL_LEVEL = "Brasil"
COUNTRY_LEVEL = "Country"
DEFAULT_COUNTRY = "BRA"
# Catalog files that must be landed with a series run before it is processed.
REQUIRED_CATALOG_FILES = ("metadata.csv", "themes.csv", "territories.csv", "countries.csv",
                          "latest_updates.csv")
# Entity type of each slice level in the import manifest; other levels map to null.
ENTITY_TYPES = {NATIONAL_LEVEL: "Country", COUNTRY_LEVEL: "Country",
                STATE_LEVEL: "AdministrativeArea1", CITY_LEVEL: "City"}

OUTPUT_COLUMNS = ["file_name", "code", "level", "variable", "entity_column", "entity", "date", "value"]


class MissingCatalogError(ValueError):
    """A series run lacks one of the catalog files it needs."""


def latest_run(landed_files: DataFrame, source: str = SERIES_SOURCE, unfinished: bool = False) -> str | None:
    """Greatest snapshot (as text) of the inventory rows of ``source``.

    Runs that are still being landed count only if ``unfinished`` ones are wanted.
    Only one value reaches the driver; it becomes a literal filter that the
    Parquet scan of the line table can push down or prune partitions with.
    """
    wanted = F.lit(True) if unfinished else finished()
    row = landed_files.filter((F.col("source") == source) & wanted).agg(F.max("snapshot").alias("s")).first()
    return row["s"] if row else None


def check_catalog_files(landed_files: DataFrame, snapshot: str | None,
                        source: str = SERIES_SOURCE,
                        required: tuple[str, ...] = REQUIRED_CATALOG_FILES) -> None:
    """Raise when any required catalog file is missing from the run."""
    if snapshot is None:
        raise MissingCatalogError(f"no {source} run has been landed")
    present = {r["file_name"] for r in (
        landed_files.filter((F.col("source") == source) & (F.col("snapshot") == snapshot)
                            & F.col("file_name").isin(list(required)))
        .select("file_name").distinct().collect())}
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingCatalogError(f"run {snapshot} lacks catalog files: {', '.join(missing)}")


def series_files(landed_files: DataFrame, snapshot: str, source: str = SERIES_SOURCE) -> DataFrame:
    """The run's series files: one row per ``values/<code>.csv`` with its header flags."""
    files = (landed_files
             .filter((F.col("source") == source) & (F.col("snapshot") == snapshot)
                     & F.col("file_name").rlike(r"^values/.+\.csv$"))
             .groupBy("file_name")
             .agg(F.max("header").alias("header"))
             .withColumn("code", F.regexp_extract("file_name", r"^values/(.+)\.csv$", 1)))
    def has(name: str):
        return F.coalesce(F.array_contains("header", name), F.lit(False))

    return files.select(
        "file_name", "code", "header",
        F.col("header").isNotNull().alias("readable"),
        has("VALDATA").alias("has_valdata"), has("VALVALOR").alias("has_valvalor"),
        has("NIVNOME").alias("has_nivnome"), has("TERCODIGO").alias("has_tercodigo"))


def run_lines(series_rows: DataFrame, snapshot: str) -> DataFrame:
    """Lines of one run; the literal snapshot filter reaches the scan."""
    return series_rows.filter(F.col("snapshot") == snapshot).select(
        "file_name", "line_no", "valdata", "valvalor", "nivnome", "tercodigo")


def catalog_entries(catalog: DataFrame, themes: DataFrame) -> DataFrame:
    """One entry per series code: its first catalog row (least ``row_pos``)
    and the name of its theme (first theme row of that id), plus its variable ID."""
    first_row = (catalog.groupBy("code")
                 .agg(F.min_by(F.struct("name", "theme_code", "comment", "source_url"), "row_pos").alias("r"))
                 .select("code", "r.name", "r.theme_code", F.col("r.comment").alias("description"),
                         "r.source_url"))
    theme_names = (themes.groupBy("id").agg(F.min_by("name", "row_pos").alias("theme"))
                   .withColumnRenamed("id", "theme_code"))
    return (first_row.join(theme_names, "theme_code", "left")
            .withColumn("variable", variable_id("name")))


def file_rejects(files: DataFrame, entries: DataFrame) -> DataFrame:
    """File-level rejects with the first reason that applies."""
    cat_codes = entries.select("code", F.lit(True).alias("in_catalog"))
    joined = files.join(cat_codes, "code", "left").join(
        entries.select("code", "theme"), "code", "left")
    reason = (F.when(~F.col("readable"), "unreadable")
              .when(~(F.col("has_valdata") & F.col("has_valvalor")), "missing_columns")
              .when(F.col("in_catalog").isNull(), "no_catalog")
              .when(F.col("theme").isNull(), "no_theme"))
    return joined.select("file_name", "code", reason.alias("reason")).filter(F.col("reason").isNotNull())


def level_values(lines: DataFrame) -> DataFrame:
    """Distinct level values per file, null included (map-side deduplicated)."""
    return lines.select("file_name", "nivnome").distinct()


def level_profile(files: DataFrame, levels: DataFrame) -> DataFrame:
    """Levels per readable file: ``n_levels`` counts distinct values (null is one),
    0 without a level column; ``multi_level`` needs the column and more than one."""
    counts = levels.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    readable = files.filter("readable")
    n_levels = F.when(F.col("has_nivnome"), F.coalesce("n", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return (readable.join(counts, "file_name", "left")
            .select("file_name", "code", "has_nivnome", n_levels.alias("n_levels"))
            .withColumn("multi_level", F.col("has_nivnome") & (F.col("n_levels") > 1)))


@dataclass
class SeriesRun:
    """The derived tables of one series run, built lazily from the landed tables."""

    snapshot: str
    files: DataFrame
    lines: DataFrame
    entries: DataFrame
    rejects: DataFrame
    profile: DataFrame
    accepted: DataFrame
    levels: DataFrame


def prepare_run(landed_files: DataFrame, series_rows: DataFrame, catalog: DataFrame,
                themes: DataFrame, snapshot: str | None = None) -> SeriesRun:
    """Resolve the run and build its file, catalog, reject and level tables."""
    snap = snapshot or latest_run(landed_files)
    if snap is None:
        raise MissingCatalogError("no series run has been landed")
    # The per-file and per-code tables are bounded by the number of series
    # files and catalog lines; they are cached so that the several jobs of a
    # run reuse them instead of re-deriving them from the line table.
    files = kept(series_files(landed_files, snap))
    lines = run_lines(series_rows, snap)
    entries = kept(catalog_entries(catalog, themes))
    rejects = kept(file_rejects(files, entries))
    levels = kept(level_values(lines))
    profile = level_profile(files, levels)
    accepted = kept(profile.join(rejects.select("file_name"), "file_name", "left_anti")
                    .join(entries.select("code", "variable"), "code", "left"))
    return SeriesRun(snap, files, lines, entries, rejects, profile, accepted, levels)


def quarantine(run: SeriesRun) -> DataFrame:
    """Rejected files (null level) and unsupported levels of accepted multi-level files."""
    file_level = run.rejects.select("code", F.lit(None).cast("string").alias("level"), "reason")
    multi = run.accepted.filter("multi_level").select("file_name", "code")
    unsupported = (run.levels.join(multi, "file_name")
                   .filter(~F.coalesce(F.col("nivnome").isin(STATE_LEVEL, CITY_LEVEL), F.lit(False)))
                   .select("code", F.col("nivnome").alias("level"), F.lit("unsupported_level").alias("reason")))
    return file_level.unionByName(unsupported)


def slices(run: SeriesRun) -> DataFrame:
    """Output slices of accepted files, derived before any row is dropped."""
    single = run.accepted.filter(~F.col("multi_level")).select(
        "code", F.lit(COUNTRY_LEVEL).alias("level"),
        F.concat("code", F.lit(".csv")).alias("file_name"),
        F.lit(False).alias("multi_level"), F.lit(True).alias("supported"))
    multi = (run.levels.join(run.accepted.filter("multi_level").select("file_name", "code"), "file_name")
             .select("code", F.col("nivnome").alias("level"),
                     F.concat(F.coalesce("nivnome", F.lit("None")), F.lit("_"), "code", F.lit(".csv"))
                     .alias("file_name"),
                     F.lit(True).alias("multi_level"),
                     F.coalesce(F.col("nivnome").isin(STATE_LEVEL, CITY_LEVEL), F.lit(False)).alias("supported")))
    return single.unionByName(multi)


def kept_slices(run: SeriesRun) -> DataFrame:
    """Slices that are written and listed in the manifest (supported ones)."""
    return slices(run).filter("supported")


def entity_column_of(multi_level: str = "multi_level"):
    return F.when(F.col(multi_level), F.lit("wikidataId")).otherwise(F.lit("place"))


# ---------------------------------------------------------------- places

def state_crosswalk(place_ids: DataFrame) -> DataFrame:
    """State rows of the crosswalk keyed by their normalised local code."""
    return place_ids.filter(F.col("kind") == "state").select(
        territory_key("local_key").alias("key"), F.col("place_id").alias("entity"))


def municipal_gazetteer(localities: DataFrame) -> DataFrame:
    """Municipalities of the gazetteer with a text key and their name key."""
    return localities.filter(F.col("collection") == "municipios").select(
        F.col("id").cast("string").alias("key"), "nome", match_key("nome").alias("name_key"))


def city_dimension(localities: DataFrame, place_ids: DataFrame) -> DataFrame:
    """Municipality code to place IDs: gazetteer name, then name key to the city
    crosswalk. Homonyms and repeated crosswalk rows give several rows per code;
    a code with no crosswalk match keeps its name with a null place ID."""
    cities = place_ids.filter(F.col("kind") == "city").select(
        match_key("local_key").alias("name_key"), F.col("place_id").alias("entity"))
    return (municipal_gazetteer(localities)
            .join(cities, "name_key", "left")
            .select("key", "nome", "entity"))


def place_dimension(localities: DataFrame, place_ids: DataFrame) -> DataFrame:
    """One lookup table for both routes: ``(route, key) -> nome, entity``."""
    states = state_crosswalk(place_ids).select(
        F.lit("state").alias("route"), "key", F.lit(None).cast("string").alias("nome"), "entity")
    cities = city_dimension(localities, place_ids).select(F.lit("city").alias("route"), "key", "nome", "entity")
    return states.unionByName(cities)


def resolve_lines(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Left-join lines carrying a ``route`` to the place dimension.

    The dimension holds the gazetteer and crosswalk only, so it is normally
    small enough to broadcast, and the hot series meets no shuffle here.
    """
    dim = measured(places).withColumnRenamed("route", "p_route").withColumnRenamed("key", "p_key")
    keyed = lines.withColumn("t_key", territory_key("tercodigo"))
    return keyed.join(dim, (F.col("route") == F.col("p_route")) & (F.col("t_key") == F.col("p_key")), "left") \
        .drop("p_route", "p_key", "t_key")


def route_compat(level: str = "nivnome") -> F.Column:
    lv = F.col(level)
    return (F.when(~F.col("multi_level"), F.lit("national"))
            .when(lv == STATE_LEVEL, F.lit("state"))
            .when(lv == CITY_LEVEL, F.lit("city")))


def route_by_level(level: str = "nivnome") -> F.Column:
    lv = F.col(level)
    return (F.when(lv.isNull() | (lv == NATIONAL_LEVEL) | ~F.col("has_nivnome"), F.lit("national"))
            .when(lv == STATE_LEVEL, F.lit("state"))
            .when(lv == CITY_LEVEL, F.lit("city")))


def routed_observations(run: SeriesRun, places: DataFrame, policy: str = "compat",
                        country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Every line of an accepted file, routed and resolved, before dropping incomplete rows."""
    if policy not in ("compat", "by_level"):
        raise ValueError(f"unknown level policy {policy!r}")
    route = route_compat() if policy == "compat" else route_by_level()
    accepted = measured(run.accepted).select("file_name", "code", "multi_level", "has_nivnome", "variable")
    routed = (run.lines.join(accepted, "file_name")
              .withColumn("route", route)
              .filter(F.col("route").isNotNull()))
    resolved = resolve_lines(routed, places)
    national = F.col("route") == "national"
    return resolved.select(
        F.when(national, F.concat("code", F.lit(".csv")))
         .otherwise(F.concat("nivnome", F.lit("_"), "code", F.lit(".csv"))).alias("file_name"),
        "code",
        F.when(national, F.lit(COUNTRY_LEVEL)).otherwise(F.col("nivnome")).alias("level"),
        "variable",
        F.when(national, F.lit("place")).otherwise(F.lit("wikidataId")).alias("entity_column"),
        F.when(national, F.lit(country)).otherwise(F.col("entity")).alias("entity"),
        F.substring("valdata", 1, 10).alias("date"),
        F.col("valvalor").alias("value"),
        "line_no", "tercodigo", "nome")


def drop_incomplete_rows(df: DataFrame, text_cols: list[str], other_cols: list[str]) -> DataFrame:
    """Keep rows whose fields are all non-null and whose text fields are not ''.

    NaN is a value, not a missing one, so it is kept (unlike ``na.drop``)."""
    cond = F.lit(True)
    for c in text_cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    for c in other_cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def harmonize(run: SeriesRun, places: DataFrame, policy: str = "compat",
              country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Place, date and value rows of every accepted series, incomplete rows dropped."""
    rows = routed_observations(run, places, policy, country)
    return drop_incomplete_rows(rows, ["entity", "date"], ["value"]).select(OUTPUT_COLUMNS)


def ambiguous_reason(rows: DataFrame, towns: DataFrame, localities: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Add ``reason`` to routed rows whose place is uncertain; it is null for all others.

    National rows that carry a territory code may belong to that territory. A
    municipality is certain if its name key is among ``towns``."""
    names = localities.filter(F.col("collection") == "municipios").select("nome", match_key("nome").alias("name_key")).distinct()
    unclear = names.join(towns, "name_key", "left_anti").select("nome", F.lit(True).alias("unclear"))
    coded = (F.col("entity") == country) & F.col("tercodigo").isNotNull() & ~F.col("tercodigo").rlike(r"\A0+\z")
    return (rows.join(measured(unclear), "nome", "left")
            .withColumn("reason", F.when(coded, "national_row_with_territory").when(F.col("unclear"), "ambiguous_municipality"))
            .drop("unclear"))


def current_observations(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per series, place and date: the value and level of the last line that has them.

    Lines are shuffled once, by what they are grouped by; a line landed twice counts once in ``n_lines``."""
    last = F.max_by(F.struct("value", "level"), "line_no").alias("last")
    current = rows.repartition("code", "entity", "date").groupBy("code", "entity", "date").agg(last, F.count_distinct("line_no").alias("n_lines"))
    types = F.create_map(*[F.lit(x) for kv in ENTITY_TYPES.items() for x in kv])
    return (current.join(measured(entries.select("code", "variable", F.col("source_url").alias("provenance"))), "code", "left")
            .select("code", "variable", "entity", F.try_element_at(types, F.col("last.level")).alias("entity_type"), "date",
                    F.col("last.value").alias("value"), "provenance", "n_lines"))


def changed_points(rows: DataFrame, latest: str, earlier: str | None) -> DataFrame:
    """Points that differ between two runs of series lines, with both values.

    A point is a code, level, territory and day; the last line that has it
    counts. Both runs are aggregated together, so the lines are shuffled once,
    as partial results."""
    runs = {"old": earlier, "new": latest}
    def of(run: str, column: str) -> F.Column:
        return F.when(F.col("snapshot") == F.lit(runs[run]), F.col(column))

    points = (rows.filter(F.col("snapshot").isin([r for r in runs.values() if r]))
              .groupBy("code", F.col("nivnome").alias("level"), F.col("tercodigo").alias("territory"), F.substring("valdata", 1, 10).alias("date"))
              .agg(*[F.max_by("valvalor", of(r, "line_no")).alias(f"{r}_value") for r in runs],
                   *[F.count(of(r, "line_no")).alias(f"{r}_lines") for r in runs]))
    change = (F.when(F.col("old_lines") == 0, "added").when(F.col("new_lines") == 0, "removed")
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "revised"))
    return (points.withColumn("change", change).filter("change is not null")
            .select("code", "level", "territory", "date", "change", "old_value", "new_value"))


def suspect_values(rows: DataFrame, factor: float = 100.0, least_points: int = 5) -> DataFrame:
    """Points at least ``factor`` times as large as is usual for their series, level and territory.

    The usual size is the median of the absolute values, in groups of at least ``least_points``. A
    group has one point for each date at most, whatever the number of lines, so its median stays small work."""
    place = ["code", "level", "territory"]
    points = (rows.groupBy("code", F.col("nivnome").alias("level"), F.col("tercodigo").alias("territory"), F.substring("valdata", 1, 10).alias("date"))
              .agg(F.max_by("valvalor", "line_no").alias("value")).filter("value is not null and not isnan(value)"))
    usual = points.groupBy(*[F.col(c).alias(f"_{c}") for c in place]).agg(F.median(F.abs("value")).alias("usual_size"), F.count("*").alias("_n"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place]
    return (points.join(usual.filter((F.col("_n") >= least_points) & (F.col("usual_size") > 0)), same)
            .filter(F.abs("value") >= factor * F.col("usual_size")).select(*place, "date", "value", "usual_size"))
