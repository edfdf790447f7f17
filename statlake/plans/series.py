"""Series jobs over a folder of landed tables.

Each function takes ``(spark, folder)``, reads the landed tables it needs from
``folder`` and returns a DataFrame. The heavy input is ``series_rows`` (one
row per landed data line); everything else is a bounded dimension that is
broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.functions.text import territory_key, variable_id
from statlake.operators import manifest as mf
from statlake.operators import places as pl
from statlake.operators import series as se
from statlake.operators.joins import caches_released, measured
from statlake.operators.labels import apply_labels, latest_answers
from statlake.session import fresh_dir
from statlake.sources import sinks, snapshots
from statlake.sources.publishing import published
from statlake.sources.tables import read_table

# Publisher under which the manifest nests the series sources.
DEFAULT_PUBLISHER = "Series publisher"
DEFAULT_PUBLISHER_URL = "https://publisher.example"


def _run(spark: SparkSession, folder: str, snapshot: str | None = None) -> se.SeriesRun:
    """The named run, or the latest one that is finished."""
    def t(name: str) -> DataFrame:
        return read_table(spark, folder, name)

    return se.prepare_run(t("landed_files"), t("series_rows"), t("series_catalog"),
                          t("series_themes"), snapshot)


def _landing_run(spark: SparkSession, folder: str) -> se.SeriesRun:
    """The latest run even if it is still being landed, for jobs that inspect what has arrived."""
    return _run(spark, folder, se.latest_run(read_table(spark, folder, "landed_files"), unfinished=True))


def _places(spark: SparkSession, folder: str) -> DataFrame:
    return se.place_dimension(read_table(spark, folder, "localities"), read_table(spark, folder, "place_ids"))


# ------------------------------------------------------------------ reading

def latest_snapshot(spark: SparkSession, folder: str, requested: dict[str, str] | None = None,
                    output_dir: str | None = None) -> DataFrame:
    """Per landed source, the run to read back: a requested snapshot or the newest
    finished one (``tmp_`` runs never finished), with its file count. The runs are
    first landed in a store with one folder each, which the choice reads."""
    landed = read_table(spark, folder, "landed_files")
    with published(spark, output_dir or fresh_dir(spark, "landed-files")) as store:
        snapshots.publish_runs(landed, store)
    return snapshots.pick_snapshots(snapshots.read_store(spark, store, landed), requested)


def land_run(spark: SparkSession, folder: str, timestamp: str = "20240420_020000", output_dir: str | None = None) -> DataFrame:
    """Publish unfinished runs under their final timestamp; the landed rows per table, source and run."""
    tables = {name: read_table(spark, folder, name) for name in ("responses", "landed_files")}
    with published(spark, output_dir or fresh_dir(spark, "landed-runs")) as out:
        for name, table in tables.items():
            snapshots.publish_runs(table, f"{out}/{name}", timestamp)
    found = []
    for name, table in tables.items():
        found.append(snapshots.read_store(spark, f"{out}/{name}", table).groupBy(F.lit(name).alias("table_name"), "source", "snapshot")
                     .agg(F.count(F.lit(1)).alias("n_rows")))
    return found[0].unionByName(found[1])


def compare_series_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every point that the latest finished run added, revised or removed, to review before importing it."""
    landed = read_table(spark, folder, "landed_files")
    latest = se.latest_run(landed)
    if latest is None:
        raise se.MissingCatalogError("no series run has been landed")
    earlier = se.latest_run(landed.filter(F.col("snapshot") < latest))
    return se.changed_points(_dated_lines(spark, folder, landed, latest), latest, earlier)


def _dated_lines(spark: SparkSession, folder: str, landed: DataFrame, run: str) -> DataFrame:
    """Lines of all runs in the files that have dates and values in ``run``."""
    files = se.series_files(landed, run).filter("has_valdata and has_valvalor").select("file_name", "code")
    return read_table(spark, folder, "series_rows").join(measured(files), "file_name")


def flag_suspect_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the latest finished run that are far too large for their place, to check before an import."""
    landed = read_table(spark, folder, "landed_files")
    latest = se.latest_run(landed)
    if latest is None:
        raise se.MissingCatalogError("no series run has been landed")
    return se.suspect_values(_dated_lines(spark, folder, landed, latest).filter(F.col("snapshot") == latest))


def read_series(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the latest run's readable series files, bound by column name."""
    lines, _ = read_series_with_files(spark, folder)
    return lines


def read_series_with_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The long line table and the file table ``(code, header, ...)`` it came from."""
    run = _landing_run(spark, folder)
    files = measured(run.files).filter("readable")
    lines = run.lines.join(files, "file_name").select(
        "code", "line_no", F.col("valdata").alias("raw_date"),
        F.when(F.col("has_valvalor"), F.col("valvalor")).alias("value"),
        F.when(F.col("has_nivnome"), F.col("nivnome")).alias("level"),
        F.when(F.col("has_tercodigo"), F.col("tercodigo")).alias("territory_code"))
    return lines, files.select("code", "header")


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The series catalog, after checking the latest run landed every catalog file."""
    landed = read_table(spark, folder, "landed_files")
    se.check_catalog_files(landed, se.latest_run(landed))
    return read_table(spark, folder, "series_catalog").select(
        "code", "name", "theme_code", "comment", "source", "source_url", "row_pos")


# ------------------------------------------------------------------ profiling

def profile_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct territory levels per readable series file and whether there are several."""
    return _landing_run(spark, folder).profile.select("code", "n_levels", "multi_level")


def quarantine_series(spark: SparkSession, folder: str) -> DataFrame:
    """Files and slices that harmonisation skips, with the reason."""
    return se.quarantine(_landing_run(spark, folder))


def split_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Output slices of every accepted series file."""
    return se.slices(_run(spark, folder)).select("code", "level", "file_name", "multi_level", "supported")


def enrich_series(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog name, theme and description of each landed series of the latest run."""
    run = _landing_run(spark, folder)
    codes = run.files.select("code").distinct()
    return (run.entries.join(codes, "code", "left_semi")
            .filter(F.col("theme").isNotNull())
            .select("code", "name", "theme_code", "theme", "description"))


def assign_variable_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Variable ID of every catalog row."""
    return read_table(spark, folder, "series_catalog").select(
        "row_pos", "code", "name", variable_id("name").alias("variable"))


def apply_variable_labels(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Labelled display name and category per catalog code (originals when no valid answer); writes the malformed answers."""
    labels, rejects = apply_variable_labels_with_rejects(spark, folder)
    sinks.write_report(rejects, output_dir or fresh_dir(spark, "rejected-labels"))
    return labels


def apply_variable_labels_with_rejects(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    entries = se.catalog_entries(read_table(spark, folder, "series_catalog"),
                                 read_table(spark, folder, "series_themes"))
    return apply_labels(entries, latest_answers(read_table(spark, folder, "responses")))


# ------------------------------------------------------------------ observations

def project_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of single-level series as national rows: entity, date text and value."""
    run = _run(spark, folder)
    single = measured(run.accepted).filter(~F.col("multi_level")).select("file_name", "code")
    return run.lines.join(single, "file_name").select(
        "code", "line_no", F.lit(se.DEFAULT_COUNTRY).alias("entity"),
        F.substring("valdata", 1, 10).alias("date"), F.col("valvalor").alias("value"))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with no missing field (empty text counts as missing, NaN does not)."""
    run = _landing_run(spark, folder)
    rows = run.lines.join(measured(run.files).select("file_name", "code"), "file_name").select(
        "code", "line_no", F.substring("valdata", 1, 10).alias("date"),
        F.col("valvalor").alias("value"), F.col("tercodigo").alias("territory"))
    return se.drop_incomplete_rows(rows, ["date", "territory"], ["value"])


def _route_level(spark: SparkSession, folder: str, level: str, route: str) -> DataFrame:
    run = _run(spark, folder)
    files = measured(run.files).select("file_name")
    lines = (run.lines.filter(F.col("nivnome") == level).join(files, "file_name", "left_semi")
             .withColumn("route", F.lit(route)))
    return se.resolve_lines(lines, _places(spark, folder))


def resolve_states(spark: SparkSession, folder: str) -> DataFrame:
    """State-level lines with their global place ID (null when unresolved)."""
    return _route_level(spark, folder, se.STATE_LEVEL, "state").select(
        "file_name", "line_no", "tercodigo", "entity")


def resolve_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Municipal lines with gazetteer name and place IDs; homonyms multiply rows."""
    return _route_level(spark, folder, se.CITY_LEVEL, "city").select(
        "file_name", "line_no", "tercodigo", "nome", "entity")


def harmonize_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed series of the latest run as place, date and value rows (compat policy)."""
    return se.harmonize(_run(spark, folder), _places(spark, folder), "compat")


def harmonize_series_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """As ``harmonize_series`` but each line is routed by its own level."""
    return se.harmonize(_run(spark, folder), _places(spark, folder), "by_level")


def unresolved_places(spark: SparkSession, folder: str) -> DataFrame:
    """Per supported multi-level slice: lines, unresolved lines and their distinct codes."""
    run = _run(spark, folder)
    places = _places(spark, folder)
    resolved_keys = places.groupBy("route", "key").agg(F.max(F.col("entity").isNotNull()).alias("resolved"))
    multi = measured(run.accepted).filter("multi_level").select("file_name", "code")
    lines = (run.lines.join(multi, "file_name")
             .withColumn("route", F.when(F.col("nivnome") == se.STATE_LEVEL, "state")
                         .when(F.col("nivnome") == se.CITY_LEVEL, "city"))
             .filter(F.col("route").isNotNull()))
    keyed = lines.withColumn("key", territory_key("tercodigo")).join(
        measured(resolved_keys), ["route", "key"], "left")
    unresolved = ~F.coalesce(F.col("resolved"), F.lit(False))
    return (keyed.withColumn("file_name", F.concat("nivnome", F.lit("_"), "code", F.lit(".csv")))
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(unresolved).alias("n_unresolved"),
                 F.count_distinct(F.when(unresolved, F.col("tercodigo"))).alias("distinct_unresolved_codes")))


def series_slice_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, places and date range of each kept slice, empty slices included."""
    run = _run(spark, folder)
    rows = se.harmonize(run, _places(spark, folder))
    stats = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("entity").alias("n_entities"),
        F.count_distinct("date").alias("n_dates"), F.min("date").alias("min_date"),
        F.max("date").alias("max_date"))
    return (se.kept_slices(run).select("file_name").join(stats, "file_name", "left")
            .select("file_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_entities", F.lit(0)).cast("bigint").alias("n_entities"),
                    F.coalesce("n_dates", F.lit(0)).cast("bigint").alias("n_dates"),
                    "min_date", "max_date"))


def series_by_theme(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog theme: harmonised series, kept slices and observation rows, to review coverage before import.

    Rows are counted per slice first (a partial aggregation before the
    shuffle), so a theme holding most of the observations sends one row per
    slice and map task to the theme step. Kept slices without rows still count
    as slices."""
    run = _run(spark, folder)
    rows = se.harmonize(run, _places(spark, folder)).groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    themes = run.entries.select("code", "theme_code", "theme")
    slices = se.kept_slices(run).select("file_name", "code").join(rows, "file_name", "left").join(themes, "code", "left")
    return (slices.groupBy("theme_code", "theme")
            .agg(F.count_distinct("code").cast("bigint").alias("n_series"),
                 F.count_distinct("file_name").cast("bigint").alias("n_slices"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows")))


# ------------------------------------------------------------------ manifest

def manifest_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest input-file entries of the kept slices."""
    return mf.manifest_inputs(_run(spark, folder))


def manifest_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest variable entries, one per variable ID."""
    return mf.manifest_variables(_run(spark, folder))


def manifest_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest source entries: the URL of each publisher source used."""
    return mf.manifest_sources(_run(spark, folder), read_table(spark, folder, "series_catalog"))


def _document(spark: SparkSession, folder: str, run: se.SeriesRun, inputs: DataFrame | None = None,
              publisher: str = DEFAULT_PUBLISHER, publisher_url: str = DEFAULT_PUBLISHER_URL) -> DataFrame:
    catalog = read_table(spark, folder, "series_catalog")
    return mf.manifest_document(inputs if inputs is not None else mf.manifest_inputs(run),
                                mf.manifest_variables(run), mf.manifest_sources(run, catalog),
                                publisher, publisher_url)


def write_manifest(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The nested import manifest; also written as one JSON document keeping null fields."""
    run = _run(spark, folder)
    doc = _document(spark, folder, run)
    with published(spark, output_dir or fresh_dir(spark, "series-output")) as out:
        sinks.write_json_document(mf.manifest_json(doc), f"{out}/manifest")
    return doc


def prune_untyped_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest inputs of every slice, without those lacking an entity type."""
    return mf.prune_untyped(mf.all_slice_inputs(_run(spark, folder))).select(
        "input_file", "provenance", "entity_type")


def _slice_headers(run: se.SeriesRun) -> DataFrame:
    kept = se.kept_slices(run).join(run.entries.select("code", "variable"), "code", "left")
    return kept.select("file_name", "code", "multi_level", F.concat(
        se.entity_column_of("multi_level"), F.lit(",date,"), F.coalesce("variable", F.lit(""))).alias("header"))


def _write_slices(headers: DataFrame, rows: DataFrame, output_dir: str) -> None:
    sinks.write_sliced_csv(rows, headers, f"{output_dir}/observations",
                           [sinks.csv_field("entity"), sinks.csv_field("date"), sinks.number_field("value")])


def _write_observations(run: se.SeriesRun, rows: DataFrame, output_dir: str) -> DataFrame:
    headers = _slice_headers(run)
    _write_slices(headers, rows, output_dir)
    counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    return headers.join(counts, "file_name", "left").select(
        "file_name", "header", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"))


def write_observations(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write one CSV per kept slice (header-only when empty); describe the written files."""
    run = _run(spark, folder)
    places = _places(spark, folder)
    rows = se.drop_incomplete_rows(se.routed_observations(run, places), ["entity", "date"], ["value"])
    with published(spark, output_dir or fresh_dir(spark, "series-output")) as out:
        return _write_observations(run, rows, out)


def _slice_validity(run: se.SeriesRun, places: DataFrame) -> DataFrame:
    """Kept slices with their row count before any drop and whether they keep all IDs."""
    raw = se.routed_observations(run, places)
    bad = F.col("entity").isNull() | (F.col("entity") == "")
    stats = raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), F.max(bad).alias("any_bad"))
    kept = se.kept_slices(run).select("file_name", "multi_level")
    return kept.join(stats, "file_name", "left").select(
        "file_name", se.entity_column_of("multi_level").alias("entity_column"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"),
        (F.col("multi_level") & F.coalesce("any_bad", F.lit(False))).alias("dropped"))


def _inputs_of(run: se.SeriesRun, slices: DataFrame) -> DataFrame:
    """Manifest inputs of the given slices."""
    return mf.manifest_inputs(run).join(slices.select(F.col("file_name").alias("input_file")), "input_file", "left_semi")


def drop_unresolved_files(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Kept slices that survive: keyed slices lose out when any place ID is missing.

    The manifest is written with the inputs of the surviving slices only."""
    run = _run(spark, folder)
    survivors = _slice_validity(run, _places(spark, folder)).filter(~F.col("dropped")).drop("dropped").cache()
    document = _document(spark, folder, run, _inputs_of(run, survivors))
    with published(spark, output_dir or fresh_dir(spark, "series-output")) as out:
        sinks.write_json_document(mf.manifest_json(document), f"{out}/manifest")
    return survivors


def repair_published_output(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Publish the latest run again without slices that miss a place ID and without untyped manifest inputs.

    The files and the manifest in ``output_dir`` are replaced together by a new
    version. Returns the manifest inputs that remain."""
    run, places = _run(spark, folder), _places(spark, folder)
    survivors = _slice_validity(run, places).filter(~F.col("dropped")).select("file_name").cache()
    inputs = mf.prune_untyped(_inputs_of(run, survivors)).cache()
    with published(spark, output_dir or fresh_dir(spark, "series-output")) as out:
        _write_slices(_slice_headers(run).join(survivors, "file_name", "left_semi"),
                      se.routed_observations(run, places), out)
        sinks.write_json_document(mf.manifest_json(_document(spark, folder, run, inputs)), f"{out}/manifest")
    return inputs


@caches_released()
def process_series_run(spark: SparkSession, folder: str, output_dir: str | None = None,
                       country: str = se.DEFAULT_COUNTRY, publisher: str = DEFAULT_PUBLISHER,
                       publisher_url: str = DEFAULT_PUBLISHER_URL) -> DataFrame:
    """Whole series job: check the catalog, harmonise the latest run, write the
    rejects, one CSV per kept slice and the manifest, replacing earlier output.

    Returns the harmonised rows."""
    landed = read_table(spark, folder, "landed_files")
    snapshot = se.latest_run(landed)
    se.check_catalog_files(landed, snapshot)
    run = _run(spark, folder, snapshot)
    places = _places(spark, folder)
    rows = se.drop_incomplete_rows(se.routed_observations(run, places, "compat", country),
                                   ["entity", "date"], ["value"])
    with published(spark, output_dir or fresh_dir(spark, "series-output")) as out:
        # The long table is written once; the CSV files, the summary and the
        # returned rows all read it back instead of re-running the harmonisation.
        sinks.write_table(rows.select(*se.OUTPUT_COLUMNS, "line_no"), f"{out}/observations_table")
        stored = spark.read.parquet(f"{out}/observations_table")
        sinks.write_table(se.quarantine(run), f"{out}/rejects")
        _write_observations(run, stored, out)
        doc = _document(spark, folder, run, publisher=publisher, publisher_url=publisher_url)
        sinks.write_json_document(mf.manifest_json(doc), f"{out}/manifest")
    return stored.select(se.OUTPUT_COLUMNS)


@caches_released()
def load_observation_store(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Load the latest run into a store with one current value per series, place and date.

    Replaces the store and the report of rows left out because their place is
    uncertain; loading the same run again gives the same store."""
    run, localities = _run(spark, folder), read_table(spark, folder, "localities")
    place_ids = read_table(spark, folder, "place_ids")
    rows = se.drop_incomplete_rows(se.routed_observations(run, se.place_dimension(localities, place_ids), "by_level"),
                                   ["entity", "date"], ["value"])
    judged = se.ambiguous_reason(rows, pl.unambiguous_towns(localities, place_ids), localities)
    with published(spark, output_dir or fresh_dir(spark, "observation-store")) as out:
        sinks.write_report(judged.filter("reason is not null").select("code", "line_no", "level", "tercodigo", "nome", "entity", "date", "value", "reason"),
                           f"{out}/ambiguous")
        sinks.write_table(se.current_observations(judged.filter("reason is null"), run.entries), f"{out}/observations")
    return spark.read.parquet(f"{out}/observations")


# ------------------------------------------------------------------ places

def read_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Municipal gazetteer with text keys, state and name key."""
    return pl.gazetteer_municipalities(read_table(spark, folder, "localities"))


def development_region_members(spark: SparkSession, folder: str) -> DataFrame:
    """Member municipalities of integrated development regions, in list order."""
    return pl.region_members(read_table(spark, folder, "localities"))


def build_name_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Folded form and match key of every place name used for joining."""
    names = pl.place_names(read_table(spark, folder, "localities"), read_table(spark, folder, "place_ids"))
    return pl.name_keys(names)


def match_ignoring_accents(spark: SparkSession, folder: str) -> DataFrame:
    """First gazetteer position (by id) of each city crosswalk name, ignoring accents."""
    loc = read_table(spark, folder, "localities").filter(F.col("collection") == "municipios") \
        .select("id", F.col("nome").alias("name"))
    probes = read_table(spark, folder, "place_ids").filter(F.col("kind") == "city") \
        .select(F.col("local_key").alias("probe")).distinct()
    return pl.match_ignoring_accents(loc, probes)


def homonym_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Gazetteer municipalities whose name matches several crosswalk place IDs."""
    return pl.homonym_fanout(read_table(spark, folder, "localities"), read_table(spark, folder, "place_ids"))
