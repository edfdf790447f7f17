import glob
import json
import os

import pytest
from statlake.operators import series as se
from statlake.plans import series as ps
from statlake.sources.publishing import current

DATE = "2020-01-01T23:00:00-03:00"
CATALOG_FILES = ["metadata.csv", "themes.csv", "territories.csv", "countries.csv", "latest_updates.csv"]
WITH_LEVELS = ["", "VALDATA", "VALVALOR", "NIVNOME", "TERCODIGO"]
WITHOUT_LEVELS = ["", "VALDATA", "VALVALOR"]

LINES = [  # code, level, territory, value
    ("N", None, None, 1.0), ("N", None, None, None),
    ("S", "Estados", "35", 2.0),
    ("M", "Brasil", "0", 3.0), ("M", "Estados", "35", 4.0), ("M", "Estados", "99", 5.0),
    ("M", "Municípios", "1", 6.0), ("M", "Municípios", "2", 7.0),
    ("E", "Estados", "99", 8.0), ("E", None, None, 9.0),
    ("X", None, None, 10.0),
]
HEADERS = {"N": WITHOUT_LEVELS, "S": WITH_LEVELS, "M": WITH_LEVELS, "E": WITH_LEVELS, "X": WITHOUT_LEVELS}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    landed = [("series", "20240101_000000", f, 1, None, None) for f in CATALOG_FILES]
    landed += [("series", "20240101_000000", f"values/{c}.csv", 1, h, None) for c, h in HEADERS.items()]
    spark.createDataFrame(landed, "source string, snapshot string, file_name string, n_bytes long, "
                                  "header array<string>, status string").write.parquet(f"{folder}/landed_files.parquet")
    rows = [("20240101_000000", f"values/{c}.csv", i, DATE, v, lv, t) for i, (c, lv, t, v) in enumerate(LINES)]
    spark.createDataFrame(rows, "snapshot string, file_name string, line_no long, valdata string, valvalor double, "
                                "nivnome string, tercodigo string").write.parquet(f"{folder}/series_rows.parquet")
    catalog = [(c, f"Serie {c}", 1, f"about {c}", "Pub", f"https://pub.example/{c}", i)
               for i, c in enumerate(["N", "S", "M", "E"])]
    spark.createDataFrame(catalog, "code string, name string, theme_code long, comment string, source string, "
                                   "source_url string, row_pos long").write.parquet(f"{folder}/series_catalog.parquet")
    spark.createDataFrame([(1, "Tema", 0)], "id long, name string, row_pos long") \
        .write.parquet(f"{folder}/series_themes.parquet")
    spark.createDataFrame(
        [("municipios", 1, None, "São João", None, None), ("municipios", 2, None, "Bom Lugar", None, None)],
        "collection string, id long, sigla string, nome string, parent struct<id:long,sigla:string,nome:string>, "
        "members array<struct<id:long,nome:string>>").write.parquet(f"{folder}/localities.parquet")
    spark.createDataFrame(
        [("state", "35", "Estado", "QS35", "EE"), ("city", "Sao Joao", None, "QC1", None),
         ("city", "Bom Lugar", None, "QC2", None), ("city", "BOM  LUGAR", None, "QC3", None)],
        "kind string, local_key string, label string, place_id string, abbreviation string") \
        .write.parquet(f"{folder}/place_ids.parquet")
    return folder


def test_compat_policy(spark, tables):
    got = sorted((r["file_name"], r["entity"], r["value"], r["entity_column"], r["level"])
                 for r in ps.harmonize_series(spark, tables).collect())
    assert got == sorted([
        ("N.csv", "BRA", 1.0, "place", "Country"),
        ("S.csv", "BRA", 2.0, "place", "Country"),
        ("Estados_M.csv", "QS35", 4.0, "wikidataId", "Estados"),
        ("Municípios_M.csv", "QC1", 6.0, "wikidataId", "Municípios"),
        ("Municípios_M.csv", "QC2", 7.0, "wikidataId", "Municípios"),
        ("Municípios_M.csv", "QC3", 7.0, "wikidataId", "Municípios"),
    ])


def test_by_level_policy(spark, tables):
    got = sorted((r["file_name"], r["entity"], r["value"]) for r in ps.harmonize_series_by_level(spark, tables).collect())
    assert got == sorted([("N.csv", "BRA", 1.0), ("Estados_S.csv", "QS35", 2.0), ("M.csv", "BRA", 3.0),
                          ("Estados_M.csv", "QS35", 4.0), ("Municípios_M.csv", "QC1", 6.0),
                          ("Municípios_M.csv", "QC2", 7.0), ("Municípios_M.csv", "QC3", 7.0),
                          ("E.csv", "BRA", 9.0)])


def test_quarantine_and_slices(spark, tables):
    q = {(r["code"], r["level"], r["reason"]) for r in ps.quarantine_series(spark, tables).collect()}
    assert q == {("X", None, "no_catalog"), ("M", "Brasil", "unsupported_level"), ("E", None, "unsupported_level")}
    kept = {r["input_file"] for r in ps.manifest_inputs(spark, tables).collect()}
    assert kept == {"N.csv", "S.csv", "Estados_M.csv", "Municípios_M.csv", "Estados_E.csv"}
    slices = {r["file_name"]: r["supported"] for r in ps.split_by_level(spark, tables).collect()}
    assert slices["None_E.csv"] is False and slices["Brasil_M.csv"] is False


def test_variable_collision_greatest_code_wins(spark, tables):
    variables = {r["variable"]: r["code"] for r in ps.manifest_variables(spark, tables).collect()}
    assert variables == {"serie_n": "N", "serie_s": "S", "serie_m": "M", "serie_e": "E"}


def test_process_run_writes_slices_and_manifest(spark, tables, tmp_path):
    out = str(tmp_path / "published")
    rows = ps.process_series_run(spark, tables, output_dir=out).collect()
    assert len(rows) == 6
    folders = {os.path.basename(p) for p in glob.glob(f"{current(spark, out)}/observations/file_name=*")}
    assert len(folders) == 5

    def read(name):
        parts = sorted(glob.glob(f"{current(spark, out)}/observations/file_name={name}/part-*"))
        return [line for p in parts for line in open(p, encoding="utf-8").read().splitlines()]

    assert read("Estados_E.csv") == ["wikidataId,date,serie_e"]
    n = read("N.csv")
    assert n[0] == "place,date,serie_n" and n[1:] == ["BRA,2020-01-01,1.0"]
    assert read("Municípios_M.csv")[0] == "wikidataId,date,serie_m"
    assert sorted(read("Municípios_M.csv")[1:]) == ["QC1,2020-01-01,6.0", "QC2,2020-01-01,7.0",
                                                     "QC3,2020-01-01,7.0"]
    manifest = json.loads(open(glob.glob(f"{current(spark, out)}/manifest/part-*")[0], encoding="utf-8").read())
    assert set(manifest["inputFiles"]) == {"N.csv", "S.csv", "Estados_M.csv", "Municípios_M.csv", "Estados_E.csv"}
    assert manifest["inputFiles"]["Estados_E.csv"] == {"provenance": "https://pub.example/E",
                                                       "entityType": "AdministrativeArea1"}
    assert list(manifest["sources"]) == [ps.DEFAULT_PUBLISHER]
    # A rerun replaces the output with identical files.
    ps.process_series_run(spark, tables, output_dir=out)
    assert read("N.csv") == n


def test_missing_catalog_file_fails(spark, tables, tmp_path):
    landed = spark.read.parquet(f"{tables}/landed_files.parquet").filter("file_name != 'themes.csv'")
    with pytest.raises(se.MissingCatalogError):
        se.check_catalog_files(landed, "20240101_000000")


def test_unresolved_slices_are_dropped(spark, tables):
    kept = {r["file_name"]: r["n_rows"] for r in ps.drop_unresolved_files(spark, tables).collect()}
    assert kept == {"N.csv": 2, "S.csv": 1, "Municípios_M.csv": 3}
    repaired = {r["input_file"] for r in ps.repair_published_output(spark, tables).collect()}
    assert "Estados_M.csv" not in repaired and "N.csv" in repaired


def test_series_by_theme_counts_every_harmonised_row(spark, tables):
    out = ps.series_by_theme(spark, tables).collect()
    harmonised = ps.harmonize_series(spark, tables)
    assert sum(r["n_rows"] for r in out) == harmonised.count()
    kept = se.kept_slices(ps._run(spark, tables)).select("file_name").distinct().count()
    assert sum(r["n_slices"] for r in out) == kept
    assert kept >= harmonised.select("file_name").distinct().count()
    assert all(r["n_series"] <= r["n_slices"] for r in out)
