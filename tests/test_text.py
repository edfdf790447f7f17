import unicodedata

import pytest
from pyspark.sql import functions as F

from statlake.functions.text import (clean_label, fold_accents, match_key, plain_number_text, territory_key,
                                     variable_id)
from statlake.operators.places import match_ignoring_accents


@pytest.mark.parametrize("name, expected", [
    ("Safra - milho - ton. - INATIVA", "safra_milho_ton_inativa"),
    ("Produção de aço", "produo_de_ao"),
    ("Pessoas inativas", "pessoas_s_inativa"),
    ("Inactive rate (discontinued)", "inactive_rate_discontinued"),
    ("a_b c", "ab_c"),
    ("  Taxa de  juros  ", "taxa_de_juros"),
    ("Série Descontinuada (antiga)", "srie_antiga_descontinuada"),
    ("___", ""),
])
def test_variable_id(spark, name, expected):
    got = spark.createDataFrame([(name,)], "name string").select(variable_id("name")).first()[0]
    assert got == expected


def test_variable_id_null(spark):
    assert spark.createDataFrame([(None,)], "name string").select(variable_id("name")).first()[0] is None


@pytest.mark.parametrize("name", ["Olho-d'Água", "São João", "Município de Itaú", "Ñandú", "Crème Brûlée"])
def test_folding_matches_unicode_decomposition(spark, name):
    def reference(s):
        return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    nfd = unicodedata.normalize("NFD", name)
    rows = spark.createDataFrame([(name,), (nfd,)], "n string").select(
        fold_accents("n").alias("f"), match_key("n").alias("k")).collect()
    assert rows[0]["f"] == reference(name) == rows[1]["f"]
    assert rows[0]["k"] == rows[1]["k"]


def test_match_key_example(spark):
    row = spark.createDataFrame([("Olho-d'Água",)], "n string").select(
        fold_accents("n").alias("f"), match_key("n").alias("k")).first()
    assert (row["f"], row["k"]) == ("Olho-d'Agua", "olhodagua")


def test_match_ignoring_accents_first_position(spark):
    candidates = spark.createDataFrame([(10, "pará"), (20, "Pará"), (30, "Para"), (5, "Outra")], "id long, name string")
    probes = spark.createDataFrame([("Para",), ("PARA",), ("Nada",)], "probe string")
    got = {r["probe"]: r["position"] for r in match_ignoring_accents(candidates, probes).collect()}
    assert got == {"Para": 2, "PARA": None, "Nada": None}


@pytest.mark.parametrize("code, key", [("035", "35"), ("35", "35"), ("000", "0"), ("35 ", "35 "), ("AB", "AB"),
                                       (None, None)])
def test_territory_key(spark, code, key):
    got = spark.createDataFrame([(code,)], "c string").select(territory_key("c")).first()[0]
    assert got == key


@pytest.mark.parametrize("value", [1.0, 0.5, 19999628796.240913, 1e22, -3.5e-7, 123456789.0, 1e-300, 2.5e300,
                                   -0.0, 12.0, 7e7])
def test_plain_number_text_round_trips(spark, value):
    text = spark.createDataFrame([(value,)], "v double").select(plain_number_text("v")).first()[0]
    assert "E" not in text
    assert float(text) == value


def test_plain_number_text_special(spark):
    rows = spark.createDataFrame([(float("nan"),), (None,)], "v double").select(plain_number_text("v")).collect()
    assert rows[0][0] == "NaN" and rows[1][0] is None


def test_clean_label(spark):
    got = spark.createDataFrame([("Flu / 2020\n x y",)], "s string").select(clean_label("s")).first()[0]
    assert got == "Flu2020xy"


def test_territory_key_in_join_is_exact(spark):
    df = spark.createDataFrame([("035",), ("35 ",)], "t string").select(territory_key("t").alias("k"))
    keys = spark.createDataFrame([("35",)], "k string")
    assert df.join(keys, "k").count() == 1
    assert df.filter(F.col("k") == "35").count() == 1


def test_match_ignoring_accents_matches_brute_force(spark):
    import unicodedata

    def fold(s):
        return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))

    # Repeated names, repeated ids and a null id; ids spread over several buckets.
    rows = [(7, "São Paulo"), (3, "Sao Paulo"), (3, "Belém"), (None, "Belem"), (2_500_000, "Itaú"),
            (1_200_000, "Itau"), (9, "Outra"), (9, "outra"), (4, "Belém")]
    candidates = spark.createDataFrame(rows, "id long, name string")
    probes = spark.createDataFrame([("Sao Paulo",), ("Belem",), ("Itau",), ("OUTRA",), ("Nenhuma",)], "probe string")
    got = {r["probe"]: r["position"]
           for r in match_ignoring_accents(candidates, probes, bucket_width=1_000_000).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    ids = [r[0] for r in ordered]

    def position(probe):
        hits = [i for i, r in enumerate(ordered) if fold(r[1]) == fold(probe)]
        # Ties in the order value share the position of the first of them.
        return ids.index(ordered[hits[0]][0]) if hits else None

    assert got == {p: position(p) for p in ["Sao Paulo", "Belem", "Itau", "OUTRA", "Nenhuma"]}


def test_folding_equals_the_unicode_database(spark):
    chars = [chr(i) for i in range(1, 0x30000) if not 0xD800 <= i < 0xE000]
    found = spark.createDataFrame([(c,) for c in chars], "c string").select("c", fold_accents("c").alias("folded")).collect()
    assert all(r.folded == "".join(x for x in unicodedata.normalize("NFD", r.c) if unicodedata.category(x)[0] != "M") for r in found)
