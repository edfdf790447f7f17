"""The vaccination import job: monthly dose counts per place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators.doses import dose_places, monthly_doses
from statlake.operators.manifest import manifest_document, manifest_json
from statlake.plans.series import DEFAULT_PUBLISHER, DEFAULT_PUBLISHER_URL
from statlake.session import fresh_dir
from statlake.sources import sinks
from statlake.sources.tables import read_table

LEVELS = ("Country", "AdministrativeArea1", "City")


def process_vaccinations_run(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Monthly doses per vaccine for the country, states and municipalities.

    Writes one observation file per level and the import manifest of these files."""
    out = output_dir or fresh_dir(spark, "doses")
    places = dose_places(read_table(spark, folder, "localities"), read_table(spark, folder, "place_ids"))
    sinks.write_table(monthly_doses(read_table(spark, folder, "vaccinations"), places), f"{out}/table")
    doses = spark.read.parquet(f"{out}/table")
    headers = spark.createDataFrame([(f"{level}.csv", "place,local_code,date,vaccine,doses") for level in LEVELS], "file_name string, header string")
    sinks.write_sliced_csv(doses.withColumn("file_name", F.concat("level", F.lit(".csv"))), headers, f"{out}/observations",
                           [sinks.csv_field(c) for c in ("entity", "local_code", "month", "co_vacina")] + [F.col("n_doses").cast("string")],
                           order_col="month")
    inputs = spark.createDataFrame([(f"{level}.csv", DEFAULT_PUBLISHER_URL, level) for level in LEVELS],
                                   "input_file string, provenance string, entity_type string")
    variables = spark.createDataFrame([("doses", "Vaccine doses", "Doses given in a month, per vaccine", "Vaccination")],
                                      "variable string, name string, description string, group string")
    sources = spark.createDataFrame([("Vaccination records", DEFAULT_PUBLISHER_URL)], "source string, url string")
    document = manifest_document(inputs, variables, sources, DEFAULT_PUBLISHER, DEFAULT_PUBLISHER_URL)
    sinks.write_json_document(manifest_json(document), f"{out}/manifest")
    return doses
