"""Places above municipalities, and municipal values summed for each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.functions.text import territory_key
from statlake.operators.joins import kept, measured
from statlake.operators.series import CITY_LEVEL

MUNICIPALITIES = "localidades/municipios.json"
REGION_LISTS = ("localidades/regioes-metropolitanas.json", "localidades/regioes-integradas-de-desenvolvimento.json")
LINES_OF_A_TASK = 250_000


def _elements(files: DataFrame, paths: tuple[str, ...]) -> DataFrame:
    """The elements of JSON arrays, one row each; any other document has none."""
    text = F.col("content").cast("string")
    listed = files.filter(F.col("path").isin(*paths)).select("path", F.explode(F.from_json(text, "array<string>")).alias("element"))
    return listed.select("path", F.try_parse_json("element").alias("element")).filter("element is not null")


def _text(value: str, member: str) -> F.Column:
    return F.try_variant_get(value, f"$.{member}", "string")


def _members(rows: DataFrame) -> DataFrame:
    """What the objects and arrays in ``value`` hold. An array's elements keep the array's name as their ``level``."""
    inner = rows.lateralJoin(rows.sparkSession.tvf.variant_explode(F.col("value").outer()).select(F.col("key"), F.col("value").alias("inner")))
    return inner.select("municipality_id", F.coalesce("key", "level").alias("level"), F.col("inner").alias("value"))


def place_hierarchy(files: DataFrame) -> DataFrame:
    """``(municipality_id, level, place_id, place_name)``: every place above each municipality.

    A municipality's document nests the places above it; the member that holds one is its level. Further
    regions list their municipalities, and their level is the file's name. The nesting may have any depth:
    each step opens all documents by one more level, until nothing is left to open. Missing parents and
    failed requests give no rows.
    """
    nested = F.schema_of_variant("value").rlike("^(OBJECT|ARRAY)<")
    towns = _elements(files, (MUNICIPALITIES,))
    level = towns.select(_text("element", "id").alias("municipality_id"), F.lit(None).cast("string").alias("level"), F.col("element").alias("value"))
    found = []
    while not (level := kept(_members(level).filter(nested))).isEmpty():
        found.append(level.filter(F.schema_of_variant("value").startswith("OBJECT")).select(
            "municipality_id", "level", _text("value", "id").alias("place_id"), _text("value", "nome").alias("place_name")))
    regions = _elements(files, REGION_LISTS).select(
        F.regexp_extract("path", r"([^/]+)\.json$", 1).alias("level"), _text("element", "id").alias("place_id"), _text("element", "nome").alias("place_name"),
        F.explode(F.try_variant_get("element", "$.municipios", "array<variant>")).alias("town"))
    places = regions.select(_text("town", "id").alias("municipality_id"), "level", "place_id", "place_name")
    for part in found:
        places = places.unionByName(part)
    return (places.filter("municipality_id is not null and place_id is not null")
            .groupBy("municipality_id", "level", "place_id").agg(F.min("place_name").alias("place_name")))


def municipal_lines(lines: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """The municipal ``lines`` of series with the ``municipality_id`` of their territory code, null if it is unknown."""
    towns = hierarchy.select("municipality_id").distinct()
    return (lines.filter(F.col("nivnome") == CITY_LEVEL).withColumn("key", territory_key("tercodigo"))
            .join(towns, F.col("key") == F.col("municipality_id"), "left").drop("key"))


def regional_totals(lines: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """``(code, level, place_id, date, total, n_values, n_members)`` from municipal lines with their municipality.

    Of several lines for a municipality and date the last one counts. A total is there if at least one
    municipality of the place has a value; ``n_members`` says how many it has in all. All lines of a series and
    date meet in one task, which totals them for every place, so lines are shuffled once and never once per place.
    """
    dated = lines.select("code", "municipality_id", F.substring("valdata", 1, 10).alias("date"), "line_no", "valvalor").filter("date != ''")
    dated = dated.repartition(1 + dated.count() // LINES_OF_A_TASK, "code", "date")
    last = dated.groupBy("code", "municipality_id", "date").agg(F.max_by("valvalor", "line_no").alias("value"))
    members = hierarchy.groupBy("level", "place_id").agg(F.count("*").alias("n_members"))
    above = measured(hierarchy.select("municipality_id", "level", "place_id").join(members, ["level", "place_id"]))
    return (last.filter("value is not null and not isnan(value)").join(above, "municipality_id")
            .groupBy("code", "level", "place_id", "date", "n_members").agg(F.sum("value").alias("total"), F.count("*").alias("n_values"))
            .select("code", "level", "place_id", "date", "total", "n_values", "n_members"))
