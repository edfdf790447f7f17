"""Health-portal harvest planning over landed HTML pages.

Pages are parsed once into facts (``functions.html``); everything else is
Spark: cleaning names, deduplicating datasets, ranking resources by format,
resolving download links and flagging API resources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.html import PAGE_FACTS_SCHEMA, page_facts_batches
from statlake.functions.text import WHITESPACE_CLASS, clean_label

PORTAL_BASE = "https://portal.saude.example"
API_BASE = "https://api.saude.example"
OPEN_API_MARKER = "https://api.saude.example/"
# Resource formats from most to least preferred; other formats are ignored.
FORMAT_PRIORITY = ("api", "csv", "json", "zip csv", "xlsx", "xls", "zip", "pdf", "odt")


def page_facts(pages: DataFrame) -> DataFrame:
    """Parse every landed page once into page, listing-item and resource-item rows."""
    return pages.select("url", "html").mapInPandas(page_facts_batches, PAGE_FACTS_SCHEMA)


def absolute(col: F.Column, base: str = PORTAL_BASE) -> F.Column:
    """A link starting with '/' gets the portal base; any other is kept as is."""
    return F.when(col.startswith("/"), F.concat(F.lit(base), col)).otherwise(col)


def extract_datasets(pages: DataFrame, facts: DataFrame, base: str = PORTAL_BASE) -> DataFrame:
    """Dataset entries of listing pages with cleaned names and absolute URLs."""
    listing = pages.filter(F.col("page").isNotNull()).select("url", "page")
    page_rows = facts.filter(F.col("kind") == "page").select("url", "pager_items")
    items = facts.filter((F.col("kind") == "dataset_item") & F.col("has_first_link")).select(
        "url", "pos", "text", "href")
    return (items.join(listing, "url").join(page_rows, "url")
            .select("page", F.col("pos").alias("item_pos"), clean_label("text").alias("name"),
                    absolute(F.col("href"), base).alias("url"), "pager_items"))


def dedupe_datasets(datasets: DataFrame) -> DataFrame:
    """First listing of each name, in page then item order."""
    return (datasets.groupBy("name")
            .agg(F.min_by(F.struct("url", "page", "item_pos"), F.struct("page", "item_pos")).alias("d"))
            .select("name", "d.url", "d.page", "d.item_pos"))


def extract_resources(facts: DataFrame, base: str = PORTAL_BASE) -> DataFrame:
    """Resources of dataset pages: link, cleaned name (format label included) and format."""
    dataset_page = F.col("url").rlike("^" + base.replace(".", r"\.") + "/dataset/[^/]+$")
    trimmed = F.regexp_replace("label", f"(?U)^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")
    return (facts.filter((F.col("kind") == "resource_item") & F.col("has_first_link") & dataset_page)
            .select(F.col("url").alias("dataset_url"), F.col("pos").alias("res_pos"), "href",
                    clean_label("text").alias("name"), "label", F.lower(trimmed).alias("format")))


def best_resource(datasets: DataFrame, resources: DataFrame) -> DataFrame:
    """Each dataset's resource with the most preferred known format, ties to the first."""
    priorities = F.array(*[F.lit(f) for f in FORMAT_PRIORITY])
    ranked = resources.withColumn("priority", (F.array_position(priorities, F.col("format")) - 1).cast("int")) \
        .filter(F.col("priority") >= 0)
    joined = datasets.select(F.col("name").alias("dataset_name"), F.col("url").alias("dataset_url")) \
        .join(ranked, "dataset_url")
    return (joined.groupBy("dataset_name")
            .agg(F.min_by(F.struct("res_pos", F.col("name").alias("resource_name"), "format", "priority", "href",
                                   "dataset_url"),
                          F.struct("priority", "res_pos")).alias("b"))
            .select("dataset_name", "b.*"))


def resource_pages(facts: DataFrame) -> DataFrame:
    """Page-level facts of every landed page, keyed by URL."""
    return facts.filter(F.col("kind") == "page").select(
        F.col("url").alias("page_url"), "first_link", "has_first_link", "button", "has_button", "mentions_login",
        "config_url")


def with_best_page(best: DataFrame, pages: DataFrame, base: str = PORTAL_BASE) -> DataFrame:
    """Best resources with the facts of their resource page (null when not landed)."""
    return best.withColumn("page_url", absolute(F.col("href"), base)).join(pages, "page_url", "left")


def page_ok() -> F.Column:
    return F.coalesce(F.col("has_button"), F.lit(False))


def resolve_file_links(best_pages: DataFrame, resources: DataFrame, pages: DataFrame,
                       base: str = PORTAL_BASE) -> tuple[DataFrame, DataFrame]:
    """Download plan of datasets whose best resource is a file, and the failed datasets."""
    files = best_pages.filter(F.col("format") != "api")
    failed = files.filter(~page_ok()).select("dataset_name", F.lit("no button link").alias("reason"))
    ok = files.filter(page_ok()).select(
        "dataset_name", "dataset_url", "resource_name", F.col("button").alias("best_button"),
        F.when(F.col("format") == "zip csv", F.lit("zip")).otherwise(F.col("format")).alias("ext"))
    cand = (ok.join(resources.select("dataset_url", "res_pos", "href", "label"), "dataset_url")
            .filter(F.lower("label").contains(F.col("ext")))
            .withColumn("page_url", absolute(F.col("href"), base))
            .join(pages.select("page_url", "first_link", "has_first_link"), "page_url")
            .filter(F.col("has_first_link") & F.col("first_link").isNotNull()))
    w = Window.partitionBy("dataset_name").orderBy("res_pos")
    links = cand.withColumn("idx", (F.row_number().over(w) - 1).cast("string"))
    suffix = clean_label("first_link")
    suffix = F.when(suffix == "", F.col("idx")).otherwise(suffix)
    linked = links.select("dataset_name", F.concat("dataset_name", F.lit("_"), "resource_name", F.lit("_"),
                                                   suffix, F.lit("."), "ext").alias("file_name"),
                          absolute(F.col("first_link"), base).alias("url"))
    fallback = ok.join(links.select("dataset_name").distinct(), "dataset_name", "left_anti").select(
        "dataset_name", F.concat("dataset_name", F.lit("_"), "resource_name", F.lit("."), "ext").alias("file_name"),
        F.col("best_button").alias("url"))
    return linked.unionByName(fallback), failed


def resolve_api_links(best_pages: DataFrame, pages: DataFrame, api_base: str = API_BASE,
                      open_api_marker: str = OPEN_API_MARKER) -> tuple[DataFrame, DataFrame]:
    """Download targets of datasets whose best resource is an API, and the failed datasets."""
    apis = best_pages.filter(F.col("format") == "api")
    failed = apis.filter(~page_ok()).select("dataset_name", F.lit("no button link").alias("reason"))
    ok = apis.filter(page_ok())
    console = pages.select(F.col("page_url").alias("button"), F.col("config_url"))
    ok = ok.drop("config_url").join(console, "button", "left")
    open_api = F.coalesce(F.col("first_link").contains(open_api_marker), F.lit(False))
    needs_auth = F.coalesce("mentions_login", F.lit(False))
    url = (F.when(open_api, F.lit(None).cast("string"))
           .when(needs_auth, F.col("button"))
           .when(F.col("config_url").isNotNull(), F.concat(F.lit(api_base), F.col("config_url")))
           .otherwise(F.col("button")))
    out = ok.select("dataset_name", F.when(open_api, "open_api").otherwise("api").alias("kind"),
                    (~open_api & needs_auth).alias("needs_auth"), url.alias("url"),
                    F.concat("dataset_name", F.lit("_"), "resource_name", F.lit(".json")).alias("file_name"))
    return out, failed


def ledger_drift(ledger: DataFrame, listed_names: DataFrame) -> DataFrame:
    """Ledger names that no listing page shows any more, with the run that first
    recorded them, the last run still holding them and how many runs did.

    The ledger is aggregated per name before it meets the listing, so repeated
    ledger rows cost one row each per map task; the listing is an anti-join key.
    """
    per_name = (ledger.filter(F.col("dataset_name").isNotNull())
                .groupBy("dataset_name")
                .agg(F.min("snapshot").alias("added_in"), F.max("snapshot").alias("last_in"),
                     F.count_distinct("snapshot").cast("bigint").alias("n_runs")))
    listed = listed_names.select(F.col("name").alias("dataset_name"))
    return per_name.join(listed, "dataset_name", "left_anti")
