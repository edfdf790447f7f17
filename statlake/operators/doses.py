"""Vaccination records as monthly dose counts of places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.functions.text import match_key, territory_key
from statlake.operators.places import only_entity, unambiguous_towns
from statlake.operators.series import DEFAULT_COUNTRY, state_crosswalk


def dose_places(localities: DataFrame, place_ids: DataFrame) -> DataFrame:
    """Per municipality code of the records: municipality and state, each with its place ID.

    Records leave out the last digit of a municipality's id. A place ID is null
    where the crosswalk has none or several, or where towns share a name key."""
    towns = (localities.filter("collection = 'municipios'").groupBy(F.expr("id div 10").cast("string").alias("code"))
             .agg(F.min_by(F.struct("id", "nome"), "id").alias("t"))
             .select("code", F.col("t.id").cast("string").alias("town"), match_key("t.nome").alias("name_key"),
                     F.substring(F.col("t.id").cast("string"), 1, 2).alias("state")))
    town_ids = unambiguous_towns(localities, place_ids).withColumnRenamed("entity", "town_entity")
    state_ids = only_entity(state_crosswalk(place_ids), "key").withColumnRenamed("entity", "state_entity")
    return (towns.join(town_ids, "name_key", "left").withColumn("key", territory_key("state")).join(state_ids, "key", "left")
            .select("code", "town", "town_entity", "state", "state_entity"))


def monthly_doses(records: DataFrame, places: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Doses per month and vaccine of the country, each state and each municipality.

    Rows with the same ``record_id`` are one dose. Doses are counted per
    municipality before they meet the places, so a town with a large share of
    them sends one row per month and vaccine. Unknown municipalities count for
    the country only."""
    doses = records.select("record_id", F.col("co_municipio_paciente").alias("code"), F.date_format("dt_vacina", "yyyy-MM").alias("month"),
                           "co_vacina").dropDuplicates(["record_id"])
    counts = doses.groupBy("code", "month", "co_vacina").agg(F.count(F.lit(1)).alias("n")).join(places, "code", "left")

    def level(name: str, code: F.Column, entity: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("level"), code.alias("local_code"), entity.alias("entity"))

    levels = F.array(level("Country", F.lit("0"), F.lit(country)), level("AdministrativeArea1", F.col("state"), F.col("state_entity")),
                     level("City", F.col("town"), F.col("town_entity")))
    return (counts.select(F.inline(levels), "month", "co_vacina", "n").where("local_code is not null")
            .groupBy("level", "local_code", "entity", "month", "co_vacina").agg(F.sum("n").alias("n_doses")))
