"""What single steps give for small made-up tables, worked out by hand."""

import datetime as dt
import json
import math

import pytest

from statlake.operators import api, portal
from statlake.operators.series import suspect_values
from statlake.plans import risk, series

RUN = "20240101_000000"
ALL = ["VALDATA", "VALVALOR", "NIVNOME", "TERCODIGO"]
TABLES = {
    "landed_files": ("source string, snapshot string, file_name string, header array<string>", [
        ("series", RUN, "values/A.csv", ["VALDATA", "VALVALOR"]), ("series", RUN, "values/B.csv", ALL), ("series", RUN, "values/C.csv", None),
        ("series", RUN, "values/D.csv", ALL), ("series", "20230101_000000", "values/A.csv", ALL)]),
    "series_rows": ("snapshot string, file_name string, line_no long, valdata string, valvalor double, nivnome string, tercodigo string", [
        (RUN, "values/A.csv", 0, "2020-01-01T00:00:00-03:00", 1.0, None, None), (RUN, "values/A.csv", 0, "2020-01-01T00:00:00-03:00", 1.0, None, None),
        (RUN, "values/A.csv", 1, None, None, None, "7"), (RUN, "values/A.csv", 2, "2021", 3.0, None, " "),
        (RUN, "values/B.csv", 0, "2020-01-01", 4.0, "Estados", "011"), (RUN, "values/B.csv", 1, "2020-01-01", 5.0, "Municípios", "0110"),
        (RUN, "values/B.csv", 2, "", 6.0, "Regiões", "1"), (RUN, "values/B.csv", 3, "2020-01-01", 7.0, "Municípios", "9"),
        ("20230101_000000", "values/A.csv", 0, "1999-01-01", 9.0, None, "1")]),
    "series_catalog": ("code string, name string, theme_code long, comment string, source string, source_url string, row_pos long", [
        ("A", "Later name", 2, "x", "S", "u9", 5), ("A", "Rate A", 1, "about A", "S", "u1", 1), ("B", "Rate B - INATIVA", 2, None, "T", None, 2), ("D", "No theme", 3, None, "U", "u3", 3)]),
    "series_themes": ("id long, name string, row_pos long", [(1, "Prices ", 0), (1, "Other", 1), (2, "Work", 2)]),
    "localities": ("collection string, id long, sigla string, nome string, parent struct<id: long, sigla: string, nome: string>, members array<struct<id: long, nome: string>>", [
        ("municipios", 110, None, "São João", (11, "AB", "Abá"), None), ("municipios", 120, None, "Other", None, None), ("estados", 11, "AB", "Abá", None, None)]),
    "place_ids": ("kind string, local_key string, place_id string", [
        ("state", "11", "wd/11"), ("city", "sao joao", "wd/a"), ("city", "SÃO-JOÃO", "wd/b")]),
    "responses": ("response_id long, source string, url string, fetched_at timestamp, body string", [
        (1, "rotulos", "http://x/?codigo=A", dt.datetime(2024, 1, 1), "old|Old|False"), (2, "rotulos", "http://x/?codigo=A", dt.datetime(2024, 1, 2), "Index|Economy/Prices|True"),
        (3, "rotulos", "http://x/?codigo=B", dt.datetime(2024, 1, 1), "only|two")]),
    "vaccinations": (", ".join(f"{c} string" for c in ["record_id", "dataset", *risk.QIDS, *risk.SENSITIVE]), [
        ("1", "d", "F", "01", None, " 10", "", "7", " 34", "86", "x")]),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


WORKED = [
    (series.enrich_series, [("A", "Rate A", 1, "Prices ", "about A"), ("B", "Rate B - INATIVA", 2, "Work", None)]),
    (series.project_observations, [("A", 0, "BRA", "2020-01-01", 1.0), ("A", 0, "BRA", "2020-01-01", 1.0), ("A", 1, "BRA", None, None), ("A", 2, "BRA", "2021", 3.0)]),
    (series.drop_incomplete, [("A", 2, "2021", 3.0, " "), ("B", 0, "2020-01-01", 4.0, "011"), ("B", 1, "2020-01-01", 5.0, "0110"), ("B", 3, "2020-01-01", 7.0, "9")]),
    (series.resolve_states, [("values/B.csv", 0, "011", "wd/11")]),
    (series.resolve_municipalities, [("values/B.csv", 1, "0110", "São João", "wd/a"), ("values/B.csv", 1, "0110", "São João", "wd/b"), ("values/B.csv", 3, "9", None, None)]),
    (series.manifest_sources, [("S", "u9"), ("T", None)]),
    (series.manifest_variables, [("rate_a", "A", "Rate A", "about A", "Prices "), ("rate_b_inativa", "B", "Rate B - INATIVA", None, "Work")]),
    (series.manifest_inputs, [("A.csv", "A", "u1", "Country"), ("Estados_B.csv", "B", None, "AdministrativeArea1"), ("Municípios_B.csv", "B", None, "City")]),
    (series.prune_untyped_inputs, [("A.csv", "u1", "Country"), ("Estados_B.csv", None, "AdministrativeArea1"), ("Municípios_B.csv", None, "City")]),
    (series.read_gazetteer, [("110", "São João", 11, "AB", "Abá", "saojoao"), ("120", "Other", None, None, None, "other")]),
    (series.apply_variable_labels, [("A", "[deprecated] Index", "Economy/Prices", True), ("B", "Rate B - INATIVA", "Work", False), ("D", "No theme", None, False)]),
    (risk.read_microdata, [("d", "F", "01", None, " 10", "", "7", " 34", "86", "x")]),
]


@pytest.mark.parametrize("job, rows", WORKED, ids=[job.__name__ for job, _ in WORKED])
def test_worked_rows(spark, folder, job, rows):
    assert bag(job(spark, folder)) == sorted(rows, key=repr)


def test_untyped_slices_are_there_before_they_are_pruned(spark, folder):
    assert ("B", "Regiões", "Regiões_B.csv", True, False) in bag(series.split_by_level(spark, folder))


def test_endpoints_by_tag(spark):
    paged = [{"name": "offset"}, {"name": "limit"}]
    get = lambda **more: {"get": {"parameters": paged, **more}}
    paths = {"/a": get(tags=["T", "U"], summary="s"), "/b": get(tags=["T"]), "/c": get(), "/d": get(security=[]), "/e/{id}": get(), "/f": {"post": {}},
             "/g": {"get": {"parameters": paged[:1]}}}
    specs = spark.createDataFrame([(1, json.dumps({"paths": paths})), (2, json.dumps({"paths": {"/a": get(tags=["Z"])}}))], "response_id long, body string")
    assert [tuple(r) for r in api.endpoints_by_tag(api.extract_endpoints(specs)).collect()] == [("T", 2), ("Unknown", 1)]


def test_api_links(spark):
    best = [("open", "R", "api", True, "b/0", "https://open/doc", True, None), ("login", "R", "api", True, "b/1", None, True, None),
            ("free", "R", "api", True, "b/2", None, False, None), ("plain", "R", "api", True, "b/3", None, False, None),
            ("broken", "R", "api", False, None, None, False, None), ("file", "R", "csv", True, "b/4", None, False, None)]
    best = spark.createDataFrame(best, "dataset_name string, resource_name string, format string, has_button boolean, button string, first_link string, mentions_login boolean, config_url string")
    pages = spark.createDataFrame([("b/2", "/v1/x"), ("b/3", None)], "page_url string, config_url string")
    links, failed = portal.resolve_api_links(best, pages, "https://api", "https://open/")
    assert bag(links) == [("free", "api", False, "https://api/v1/x", "free_R.json"), ("login", "api", True, "b/1", "login_R.json"),
                          ("open", "open_api", False, None, "open_R.json"), ("plain", "api", False, "b/3", "plain_R.json")]
    assert [r.dataset_name for r in failed.collect()] == ["broken"]


def test_suspect_values(spark):
    usual = [("s", None, "1", f"200{i}-01-01", i, v) for i, v in enumerate([1.0, -2.0, 3.0, 4.0, -250.0, math.nan, None])]
    rows = [*usual, ("s", None, "1", "2001-01-01", 0, 999.0),  # an earlier line of a point doesn't count
            *[("s", "x", "1", f"200{i}-01-01", 0, 1.0 if i else 1e9) for i in range(4)], *[("t", None, None, f"200{i}-01-01", 0, 0.0 if i else 1e9) for i in range(6)]]
    table = spark.createDataFrame(rows * 2, "code string, nivnome string, tercodigo string, valdata string, line_no long, valvalor double")
    assert bag(suspect_values(table, 80)) == [("s", None, "1", "2004-01-01", -250.0, 3.0)]
    assert not bag(suspect_values(table, 100))
