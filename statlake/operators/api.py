"""Open-API harvest over landed responses: endpoints, pages, records, summaries.

Landed pages are rows ``(snapshot, endpoint, page_offset, fetched_at, body)``.
Pages are small envelopes around many records, so page-level decisions
(state, trimming, summaries, reuse) are computed on page metadata, and records
are exploded only for the pages that are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.operators.ordering import prefix_sum
from statlake.sources.snapshots import UNFINISHED_PREFIX

API_SOURCE = "saude_api"
PAGE_LIMIT = 100
UNKNOWN_TAG = "Unknown"


# ------------------------------------------------------------------ endpoints

def extract_endpoints(specs: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Paged GET endpoints that need no authentication, from OpenAPI documents.

    Kept: a path without '{' whose ``get`` object has no ``security`` key at
    all (a null or empty value also excludes) and whose parameters include both
    ``limit`` and ``offset``. ``summary`` defaults to '' and ``tag`` to the
    first tag, or 'Unknown' when the key is absent. A path listed by several
    documents appears once (the first document wins).
    """
    doc = F.from_json("body", "map<string,string>")
    paths = specs.select("response_id", F.explode(F.from_json(doc["paths"], "map<string,string>"))
                         .alias("endpoint", "item"))
    item = F.from_json("item", "map<string,string>")
    get = F.from_json(F.try_element_at(item, F.lit("get")), "map<string,string>")
    params = F.from_json(F.try_element_at(F.col("get"), F.lit("parameters")), "array<struct<name:string>>")
    tags = F.from_json(F.try_element_at(F.col("get"), F.lit("tags")), "array<string>")

    def has_param(name: str) -> F.Column:
        return F.coalesce(F.exists(params, lambda p: p["name"] == name), F.lit(False))

    candidates = (paths.withColumn("get", get)
                  .filter(~F.col("endpoint").contains("{") & F.col("get").isNotNull()
                          & ~F.map_contains_key("get", "security")
                          & has_param("limit") & has_param("offset"))
                  .select("response_id", "endpoint",
                          F.coalesce(F.try_element_at(F.col("get"), F.lit("summary")), F.lit("")).alias("summary"),
                          F.when(F.map_contains_key("get", "tags"), F.try_element_at(tags, F.lit(1)))
                           .otherwise(F.lit(UNKNOWN_TAG)).alias("tag")))
    return (candidates.groupBy("endpoint")
            .agg(F.min_by(F.struct("summary", "tag"), "response_id").alias("e"))
            .select("endpoint", "e.summary", "e.tag", F.lit(limit).cast("int").alias("limit")))


def endpoints_by_tag(endpoints: DataFrame) -> DataFrame:
    """Eligible endpoints per tag, ordered by tag."""
    return (endpoints.groupBy("tag").agg(F.count(F.lit(1)).alias("n_endpoints")).orderBy("tag"))


# ------------------------------------------------------------------ pages

def fetched_pages(responses: DataFrame, source: str = API_SOURCE) -> DataFrame:
    """Every landed page response with its body."""
    return (responses.filter((F.col("source") == source) & F.col("endpoint").isNotNull())
            .select("response_id", "snapshot", "endpoint", "page_offset", "fetched_at", "body"))


def latest_fetch(pages: DataFrame) -> DataFrame:
    """One row per page: when a page was fetched twice the latest fetch (then greatest response id) wins."""
    keys = ["snapshot", "endpoint", "page_offset"]
    rest = [c for c in pages.columns if c not in keys]
    return (pages.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "response_id")).alias("p"))
            .select(*keys, "p.*"))


def landed_pages(responses: DataFrame, source: str = API_SOURCE) -> DataFrame:
    """The page bodies that count."""
    return latest_fetch(fetched_pages(responses, source))


def page_states(responses: DataFrame, source: str = API_SOURCE) -> DataFrame:
    """State and record count of the pages that count. Bodies are read beside the scan and never shuffled."""
    return latest_fetch(page_records(fetched_pages(responses, source)).drop("body", "records"))


def with_records(pages: DataFrame, responses: DataFrame, source: str = API_SOURCE) -> DataFrame:
    """``pages`` with their records; only their own bodies are shuffled."""
    bodies = fetched_pages(responses, source).select("response_id", "body").join(pages.select("response_id"), "response_id", "left_semi")
    return page_records(pages.drop("n_records", "page_state").join(bodies.dropDuplicates(["response_id"]), "response_id"))


def _truthy(v: F.Column) -> F.Column:
    kind = F.schema_of_variant(v)
    return (F.when(kind == "VOID", F.lit(False))
            .when(kind == "STRING", F.variant_get(v, "$", "string") != "")
            .when(kind == "BOOLEAN", F.variant_get(v, "$", "boolean"))
            .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(True))
            .otherwise(F.coalesce(F.try_variant_get(v, "$", "double") != 0, F.lit(True))))


def page_records(pages: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Classify each page body and attach its records as an ``array<variant>``.

    An array holds the records; an object holds them under its first key (in
    document order), ``{}`` holds none and a non-array first value makes the
    page failed; any other value is one record when truthy. A null or
    unparsable body is a failed page. ``page_state`` is failed, empty, short
    (fewer than ``limit``) or full.
    """
    v = F.try_parse_json("body")
    keys = F.json_object_keys("body")
    first_key = F.try_element_at(keys, F.lit(1))
    first_val = F.try_element_at(F.from_json("body", "map<string,variant>"), first_key)
    top_array = F.try_variant_get(v, "$", "array<variant>")
    first_array = F.try_variant_get(first_val, "$", "array<variant>")
    empty = F.array().cast("array<variant>")
    is_object = keys.isNotNull()
    records = (F.when(F.col("body").isNull() | v.isNull(), F.lit(None))
               .when(top_array.isNotNull(), top_array)
               .when(is_object & (F.size(keys) == 0), empty)
               .when(is_object, first_array)
               .when(_truthy(v), F.array(v))
               .otherwise(empty))
    with_recs = pages.withColumn("records", records)
    n = F.size("records")
    state = (F.when(F.col("records").isNull(), "failed").when(n == 0, "empty")
             .when(n < limit, "short").otherwise("full"))
    return with_recs.select("*", F.when(F.col("records").isNotNull(), n.cast("bigint")).alias("n_records"),
                            state.alias("page_state"))


def explode_records(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record: zero-based ``position`` in its page and its JSON text."""
    return pages.select(*keep, F.posexplode("records").alias("position", "rv")).select(
        *keep, F.col("position").cast("bigint").alias("position"), F.to_json("rv").alias("record"))


def trim_pages(pages: DataFrame) -> DataFrame:
    """Keep each run's pages, in offset order, up to and including the first
    failed, empty or short page. The cut-off is a grouped minimum, not a window,
    so an endpoint with a huge number of pages never lands in one task."""
    stop = F.col("page_state").isin("failed", "empty", "short")
    first_stop = pages.groupBy("snapshot", "endpoint").agg(
        F.min(F.when(stop, F.col("page_offset"))).alias("stop_offset"))
    return (pages.join(first_stop, ["snapshot", "endpoint"])
            .filter(F.col("stop_offset").isNull() | (F.col("page_offset") <= F.col("stop_offset")))
            .drop("stop_offset"))


def summarize(kept: DataFrame, endpoints: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Per run and endpoint: records, pages attempted, times and status.

    failed: no records. complete: offsets exactly 0, limit, 2*limit, ... and
    the last page is empty or short. Otherwise in_progress."""
    agg = kept.groupBy("snapshot", "endpoint").agg(
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("total_records"),
        F.count(F.lit(1)).cast("bigint").alias("pages_downloaded"),
        F.max("fetched_at").alias("download_date"),
        ((F.unix_micros(F.max("fetched_at").cast("timestamp"))
          - F.unix_micros(F.min("fetched_at").cast("timestamp"))) / 1e6).alias("elapsed_seconds"),
        F.min("page_offset").alias("min_offset"), F.max("page_offset").alias("max_offset"),
        F.bool_and(F.col("page_offset") % limit == 0).alias("aligned"),
        F.max_by("page_state", "page_offset").alias("last_state"))
    gap_free = ((F.col("min_offset") == 0) & F.col("aligned")
                & (F.col("pages_downloaded") == F.col("max_offset") / limit + 1))
    status = (F.when(F.col("total_records") == 0, "failed")
              .when(gap_free & F.col("last_state").isin("empty", "short"), "complete")
              .otherwise("in_progress"))
    meta = endpoints.select("endpoint", "summary", "tag")
    return (agg.join(meta, "endpoint", "left")
            .select("snapshot", "endpoint", "summary", "tag",
                    F.col("download_date").cast("timestamp_ntz").alias("download_date"),
                    "total_records", "pages_downloaded", "elapsed_seconds", status.alias("status")))


def reuse_decisions(summaries: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per endpoint: keep a complete current result, refetch an incomplete one,
    else carry over the newest complete earlier result, else fetch anew."""
    current = F.col("snapshot").startswith(UNFINISHED_PREFIX)
    per = summaries.filter(F.col("status") != "failed").groupBy("endpoint").agg(
        F.max(F.when(current & (F.col("status") == "complete"), F.col("snapshot"))).alias("cur_complete"),
        F.max(F.when(current & (F.col("status") == "in_progress"), F.col("snapshot"))).alias("cur_partial"),
        F.max(F.when(~current & (F.col("status") == "complete"), F.col("snapshot"))).alias("earlier"))
    d = endpoints.select("endpoint").join(per, "endpoint", "left")
    action = (F.when(F.col("cur_complete").isNotNull(), "keep")
              .when(F.col("cur_partial").isNotNull(), "refetch")
              .when(F.col("earlier").isNotNull(), "carry_over")
              .otherwise("fetch"))
    source = (F.when(F.col("cur_complete").isNotNull(), F.col("cur_complete"))
              .when(F.col("cur_partial").isNotNull(), F.lit(None))
              .otherwise(F.col("earlier")))
    return d.select("endpoint", action.alias("action"), source.cast("string").alias("source_snapshot"))


def store_name(endpoint: str = "endpoint") -> F.Column:
    """Stored file name of an endpoint: leading '/' removed, other '/' as '_', plus '.json'."""
    return F.concat(F.regexp_replace(F.regexp_replace(F.col(endpoint), "^/+", ""), "/", "_"), F.lit(".json"))


def stored_records(kept: DataFrame, summaries: DataFrame) -> DataFrame:
    """Records of every non-failed result, numbered from 0 across its pages.

    A page's first position is the running record count of the earlier pages,
    computed by a bucketed prefix sum over page metadata only."""
    ok = summaries.filter(F.col("status") != "failed").select("snapshot", "endpoint", "status")
    pages = kept.join(ok, ["snapshot", "endpoint"])
    offsets = prefix_sum(pages.select("snapshot", "endpoint", "page_offset",
                                      F.coalesce("n_records", F.lit(0)).alias("n")),
                         ["snapshot", "endpoint"], "page_offset", "n", "start")
    with_start = pages.join(offsets.select("snapshot", "endpoint", "page_offset", "start"),
                            ["snapshot", "endpoint", "page_offset"])
    recs = explode_records(with_start, ["snapshot", "endpoint", "status", "start"])
    return recs.select("snapshot", store_name().alias("file_name"),
                       (F.col("start") + F.col("position")).cast("bigint").alias("position"),
                       "record", "status")


def run_order(snapshot: str = "snapshot") -> F.Column:
    """Sort key of harvest runs: finished runs by name, the unfinished run last."""
    return F.struct(F.col(snapshot).startswith(UNFINISHED_PREFIX).alias("unfinished"), F.col(snapshot).alias("name"))


def endpoint_freshness(summaries: DataFrame, endpoints: DataFrame, runs: DataFrame) -> DataFrame:
    """Per eligible endpoint: its newest complete run and how many runs came after it.

    ``runs`` holds one row per harvest run (``snapshot``). Runs are few (one per
    harvest), so they are ranked with one small window and the rank meets the
    endpoints through an equi-join; endpoints and runs are never paired.
    ``runs_since`` is 0 when the newest run is complete and null when no run
    ever was.
    """
    distinct_runs = runs.select("snapshot").distinct()
    n_runs = distinct_runs.count()
    ranked = distinct_runs.select(F.col("snapshot").alias("newest_complete"),
                                  F.row_number().over(Window.orderBy(run_order())).alias("_rank"))
    newest = (summaries.filter(F.col("status") == "complete")
              .groupBy("endpoint").agg(F.max_by("snapshot", run_order()).alias("newest_complete")))
    return (endpoints.select("endpoint", "tag").distinct()
            .join(newest, "endpoint", "left")
            .join(ranked, "newest_complete", "left")
            .select("endpoint", "tag", "newest_complete",
                    (F.lit(n_runs) - F.col("_rank")).cast("bigint").alias("runs_since"),
                    F.lit(n_runs).cast("bigint").alias("n_runs")))
