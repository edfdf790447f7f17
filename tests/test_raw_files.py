"""Jobs over landed files as they came, on small made-up files."""

import itertools
import json
import random
import re

import pytest

from statlake.operators import regions
from statlake.sources.publishing import current

LINE = ("2020-01-01", 1.5, "Estados", "035")
# Made-up series files, some of them broken on purpose.
SERIES = {
    "values/A.csv": b"VALDATA,VALVALOR,NIVNOME,TERCODIGO\n2020-01-01,1.5,Estados,035\n",
    "values/B.csv": b'\xef\xbb\xbf,TERCODIGO,NOTA,VALVALOR,VALDATA,NIVNOME\r\n0,035,"a, ""b""\r\n\r\nc",1.5e0,2020-01-01,"Estados"\r\n\r\n1,,x,...,,\r\n',
    "values/C.csv": "VALVALOR,VALDATA\n-7,São João".encode(),
    "values/D.csv": b"VALDATA,VALVALOR\n",
    "values/latin.csv": "VALDATA,VALVALOR\nSão,1".encode("latin-1"),
    "values/open.csv": b'VALDATA,VALVALOR\n2020,"1\n2021,2\n',
    "values/long.csv": b"VALDATA,VALVALOR\n2020,1\n2021,2,3\n",
    "values/empty.csv": b"",
    "values/other.csv": b"VALDATA,VALOR\n2020,1\n",
    "notes/A.csv": b"VALDATA,VALVALOR\n2020,1\n",
}
LINES = {("A", 0, *LINE, None), ("B", 0, *LINE, None), ("B", 1, None, None, None, None, None), ("C", 0, "São João", -7.0, None, None, None),
         *[(code, None, None, None, None, None, reason) for code, reason in
           [("latin", "not_utf8"), ("open", "broken"), ("long", "broken"), ("empty", "broken"), ("other", "missing_columns")]]}


def table(spark, files):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")


PLACES = {
    "localidades/municipios.json": [
        {"id": 1, "nome": "A", "micro": {"id": 10, "nome": "M", "UF": {"id": 7, "nome": "S"}}, "imediata": {"id": "020", "nome": "I", "UF": {"id": 7, "nome": "S"}}},
        {"id": 2, "nome": "B", "micro": None, "imediata": {"id": "020", "nome": "I", "UF": {"id": 7, "nome": "S"}}}],
    "localidades/regioes-metropolitanas.json": [{"id": "01", "nome": "R", "municipios": [{"id": 2, "nome": "B", "UF": {"id": 9, "nome": "x"}}]}],
    "localidades/regioes-integradas-de-desenvolvimento.json": {},
}
ABOVE = {("1", "micro", "10", "M"), ("1", "UF", "7", "S"), ("1", "imediata", "020", "I"), ("2", "imediata", "020", "I"), ("2", "UF", "7", "S"),
         ("2", "regioes-metropolitanas", "01", "R")}


def test_places_above_municipalities_and_their_totals(spark):
    files = table(spark, {p: json.dumps(d).encode() for p, d in PLACES.items()})
    hierarchy = regions.place_hierarchy(files).cache()
    assert sorted(map(tuple, hierarchy.collect())) == sorted(ABOVE)
    rows = [("s", 0, "2020-01-01T00", 5.0, "Municípios", "01"), ("s", 0, "2020-01-01T00", 5.0, "Municípios", "01"), ("s", 1, "2020-01-01", 6.0, "Municípios", "1"),
            ("s", 2, "2020-01-01", 10.0, "Municípios", "2"), ("s", 3, "2021-01-01", float("nan"), "Municípios", "2"), ("s", 4, "2020-01-01", 1.0, "Municípios", "99"),
            ("s", 5, "2020-01-01", 1.0, "Estados", "1"), ("s", 6, "", 1.0, "Municípios", "1"), ("s", 7, None, 1.0, "Municípios", "1")]
    lines = regions.municipal_lines(spark.createDataFrame(rows, "code string, line_no long, valdata string, valvalor double, nivnome string, tercodigo string"), hierarchy)
    assert [r.line_no for r in lines.filter("municipality_id is null").collect()] == [4]
    day = "2020-01-01"
    assert sorted(map(tuple, regions.regional_totals(lines.filter("municipality_id is not null"), hierarchy).collect())) == [
        ("s", "UF", "7", day, 16.0, 2, 2), ("s", "imediata", "020", day, 16.0, 2, 2), ("s", "micro", "10", day, 6.0, 1, 1),
        ("s", "regioes-metropolitanas", "01", day, 10.0, 1, 1)]


def test_totals_shuffle_no_row_per_place(spark):
    hierarchy = spark.createDataFrame([("1", "UF", "7", "S"), ("2", "UF", "7", "S")], "municipality_id string, level string, place_id string, place_name string")
    lines = spark.createDataFrame([("s", "1", "2020-01-01", 1, 5.0), ("s", "2", "2020-01-01", 2, 6.0)], "code string, municipality_id string, valdata string, line_no long, valvalor double")
    totals = regions.regional_totals(lines, hierarchy)
    assert [tuple(r) for r in totals.collect()] == [("s", "UF", "7", "2020-01-01", 11.0, 2, 2)]
    assert not re.search(r"hashpartitioning\(code#\d+, level#", totals._jdf.queryExecution().executedPlan().toString())


def people(seed, columns, rows):
    """Made-up records whose first columns tell people apart best."""
    rng = random.Random(seed)
    return [tuple(str(rng.randrange(2 + 60 // (1 + i))) for i in range(columns)) for _ in range(rows)]


def brute_force(records, qids, limit):
    for size in range(1, len(qids) + 1):
        shares = [(tuple(qids[i] for i in chosen), len({tuple(r[i] for i in chosen) for r in records}) / len(records))
                  for chosen in itertools.combinations(range(len(qids)), size)]
        if risky := [s for s in shares if s[1] >= limit]:
            return risky
    return []
