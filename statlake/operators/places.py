"""Gazetteer dimensions and name matching for place resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.functions.text import fold_accents, match_key
from statlake.operators.ordering import prefix_sum


def gazetteer_municipalities(localities: DataFrame) -> DataFrame:
    """Municipalities with a text key, their state and their name match key."""
    return localities.filter(F.col("collection") == "municipios").select(
        F.col("id").cast("string").alias("municipality_id"), "nome",
        F.col("parent.id").alias("state_id"), F.col("parent.sigla").alias("state_sigla"),
        F.col("parent.nome").alias("state_nome"), match_key("nome").alias("name_key"))


def region_members(localities: DataFrame) -> DataFrame:
    """One row per member municipality of each integrated development region, in list order."""
    return (localities.filter(F.col("collection") == "regioes-integradas")
            .select(F.col("id").alias("region_id"), F.col("nome").alias("region_nome"),
                    F.posexplode("members").alias("position", "m"))
            .filter(F.col("m").isNotNull())
            .select("region_id", "region_nome", F.col("position").cast("bigint").alias("position"),
                    F.col("m.id").cast("string").alias("municipality_id"),
                    F.col("m.nome").alias("municipality_nome")))


def place_names(localities: DataFrame, place_ids: DataFrame) -> DataFrame:
    """Every distinct name used for joining (gazetteer names and city crosswalk keys)."""
    gaz = localities.filter(F.col("collection") == "municipios").select(F.col("nome").alias("name"))
    cw = place_ids.filter(F.col("kind") == "city").select(F.col("local_key").alias("name"))
    return gaz.unionByName(cw).filter(F.col("name").isNotNull()).distinct()


def name_keys(names: DataFrame, col: str = "name") -> DataFrame:
    """The accent-folded form and the match key of each name."""
    return names.select(col, fold_accents(col).alias("folded"), match_key(col).alias("match_key"))


def match_ignoring_accents(candidates: DataFrame, probes: DataFrame,
                           candidate_col: str = "name", order_col: str = "id",
                           probe_col: str = "probe", bucket_width: int = 1_000_000) -> DataFrame:
    """For each probe, the zero-based position of the first candidate equal to it
    once accents are removed (case and punctuation still matter), else null.

    Positions rank the candidates by the numeric ``order_col`` (nulls first, as
    an ascending sort puts them). A candidate's position is the number of
    candidates ordered before it, taken from a bucketed prefix sum of the row
    count per order value, so no task sorts the whole candidate list. Each
    folded name keeps only its least order value; the probes meet those with an
    equi-join on the folded key and are never compared pairwise.
    """
    cands = candidates.select(F.col(order_col).alias("_o"), fold_accents(candidate_col).alias("folded"))
    per_value = cands.groupBy("_o").agg(F.count(F.lit(1)).alias("_n"))
    before = prefix_sum(per_value, [], "_o", "_n", "position", bucket_width).select("_o", "position")
    # Structs order false before true, so a null order value counts as the least.
    least = (cands.groupBy("folded")
             .agg(F.min(F.struct(F.col("_o").isNotNull().alias("known"), F.col("_o").alias("o")))["o"]
                  .alias("_first")))
    first = least.join(before, least["_first"].eqNullSafe(before["_o"])).select("folded", "position")
    keyed = probes.select(F.col(probe_col).alias("probe"), fold_accents(probe_col).alias("folded"))
    return keyed.join(first, "folded", "left").select("probe", "position")


def only_entity(crosswalk: DataFrame, key: str) -> DataFrame:
    """The place ID of each key that has just one."""
    return (crosswalk.groupBy(key).agg(F.min("entity").alias("entity"), F.max("entity").alias("_last"))
            .where("entity = _last").drop("_last"))


def unambiguous_towns(localities: DataFrame, place_ids: DataFrame) -> DataFrame:
    """``(name_key, entity)`` of the name keys that one municipality and one place ID have."""
    names = localities.filter("collection = 'municipios'").select("id", match_key("nome").alias("name_key"))
    unshared = names.groupBy("name_key").agg(F.count_distinct("id").alias("n")).where("n = 1").select("name_key")
    cities = place_ids.filter("kind = 'city'").select(match_key("local_key").alias("name_key"), F.col("place_id").alias("entity"))
    return only_entity(cities, "name_key").join(unshared, "name_key")


def homonym_fanout(localities: DataFrame, place_ids: DataFrame) -> DataFrame:
    """Municipalities whose name key matches more than one crosswalk place ID."""
    cw = (place_ids.filter(F.col("kind") == "city")
          .select(match_key("local_key").alias("name_key"), "place_id").distinct())
    ids = cw.groupBy("name_key").agg(F.sort_array(F.collect_set("place_id")).alias("place_ids"))
    gaz = gazetteer_municipalities(localities)
    return (gaz.join(ids, "name_key")
            .select("municipality_id", "nome", F.size("place_ids").cast("bigint").alias("n_place_ids"),
                    "place_ids")
            .filter(F.col("n_place_ids") > 1))
