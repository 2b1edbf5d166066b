"""Landed search pages: classify each landing, pick the landing that counts for a page,
and decide per run and category which pages a collector policy keeps.

The collectors walk pages 0, 1, 2 of a category and stop at the first failing page. Here
that is a decision over a narrow table (keys, flags and the edge count, no body): the
counting landing per page is a min-aggregate, and the stop page is a window over at most
`max_pages` rows per run and category, so neither can be skewed by repeated landings. Only
the final join brings the page bodies back.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resalelens.operators.dedup import first_by
from resalelens.operators.joins import spread
from resalelens.schemas import CORRUPT_RECORD, RESPONSE_BODY

STRICT = "strict"
LENIENT = "lenient"
MAX_PAGES = 3
OK_STATUS = 200

# Landing outcomes, in the order they are tested.
TRANSPORT_ERROR, HTTP_STATUS, MALFORMED, EMPTY, OK = (
    "transport_error", "http_status", "malformed", "empty", "ok")
OUTCOMES = (TRANSPORT_ERROR, HTTP_STATUS, MALFORMED, EMPTY, OK)


def parsed_body(body: Column) -> Column:
    """The response body parsed with the declared schema."""
    return F.from_json(body, RESPONSE_BODY, {"columnNameOfCorruptRecord": CORRUPT_RECORD})


def is_json_object(body: Column, parsed: Column) -> Column:
    """True when the body is a JSON object. NULL, blank and non-JSON bodies are not.

    A parse that flags a corrupt record may only have met a mistyped field; only then is
    the body parsed a second time to ask whether it is an object at all. The parser stops at
    the end of the object; text behind it shows when the body stands inside an array.
    """
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2, F.lit(False))
    return (F.when(parsed.isNull() | ~alone, F.lit(False))
            .when(parsed[CORRUPT_RECORD].isNull(), F.lit(True))
            .otherwise(F.json_object_keys(body).isNotNull()))


def edges_of(parsed: Column) -> Column:
    """The elements of the edges array, or NULL when the path is missing or holds something else."""
    return F.try_variant_get(parsed["data"]["search"]["products"]["edges"], "$", "array<variant>")


def classify_landings(pages: DataFrame, keep_edges: bool = False) -> DataFrame:
    """Per landing: is_object, n_edges and outcome; the body is dropped unless edges are kept."""
    cols = [c for c in pages.columns if c != "body"]
    # Parse once into a column; the flags below read it instead of parsing again.
    out = pages.select(*cols, "body", parsed_body(F.col("body")).alias("_parsed"))
    parsed = F.col("_parsed")
    out = out.select(*cols, is_json_object(F.col("body"), parsed).alias("is_object"),
                     edges_of(parsed).alias("_edges"))
    out = out.withColumn("_edges", F.when(F.col("is_object"), F.col("_edges")))
    out = out.withColumn("n_edges", F.coalesce(F.size("_edges").cast("bigint"), F.lit(0).cast("bigint")))
    out = out.withColumn("outcome", landing_outcome(F.col("status"), F.col("is_object"), F.col("n_edges")))
    return out if keep_edges else out.drop("_edges")


def landing_outcome(status: Column, is_object: Column, n_edges: Column) -> Column:
    return (F.when(status.isNull(), F.lit(TRANSPORT_ERROR))
            .when(status != OK_STATUS, F.lit(HTTP_STATUS))
            .when(~is_object, F.lit(MALFORMED))
            .when(n_edges == 0, F.lit(EMPTY))
            .otherwise(F.lit(OK)))


def page_fails(policy: str) -> Column:
    """Whether a classified landing stops its category under the policy."""
    if policy == STRICT:
        return F.col("outcome") != F.lit(OK)
    if policy == LENIENT:
        return ~F.col("is_object")
    raise ValueError(f"unknown page policy {policy!r}")


def counting_landings(landings: DataFrame) -> DataFrame:
    """One landing per (run_id, category, page): earliest fetched_at, then lowest fetch_id.

    Identical copies of a landing collapse here too, partially before the shuffle.
    """
    return first_by(landings, ["run_id", "category", "page"], ["fetched_at", "fetch_id"])


def accepted_pages(pages: DataFrame, policy: str = STRICT, max_pages: int = MAX_PAGES,
                   with_fetched_at: bool = False) -> DataFrame:
    """Pages a policy keeps: below max_pages and before the first failing page.

    Returns run_id, category, category_ord, page, fetch_id, n_edges (and fetched_at).
    """
    low = pages.where(F.col("page") < max_pages).select("fetch_id", "run_id", "category", "category_ord", "page", "status", "body", "fetched_at")
    lands = classify_landings(spread(low, pages.select("fetch_id")))
    counting = counting_landings(lands).withColumn("_fails", page_fails(policy))
    stop = F.min(F.when(F.col("_fails"), F.col("page"))).over(Window.partitionBy("run_id", "category"))
    kept = counting.withColumn("_stop", stop).where(F.col("_stop").isNull() | (F.col("page") < F.col("_stop")))
    cols = ["run_id", "category", "category_ord", "page", "fetch_id", "n_edges"]
    return kept.select(*cols, *(["fetched_at"] if with_fetched_at else []))


def quarantined_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Every distinct landing the strict policy does not use, with the first reason that applies.

    Reasons: superseded, beyond_page_limit, transport_error, http_status, malformed, empty,
    after_failure. Accepted and quarantined fetch ids together are all distinct fetch ids.
    """
    lands = first_by(classify_landings(pages), ["fetch_id"], [])
    counting = (lands.groupBy("run_id", "category", "page")
                .agg(F.min(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("_counting_id")))
    first_fail = (counting_landings(lands).where(F.col("page") < max_pages)
                  .where(page_fails(STRICT))
                  .groupBy("run_id", "category").agg(F.min("page").alias("_stop")))
    ranked = (lands.join(counting, ["run_id", "category", "page"], "left")
              .join(first_fail, ["run_id", "category"], "left"))
    reason = (F.when(F.col("fetch_id") != F.col("_counting_id"), F.lit("superseded"))
              .when(F.col("page") >= max_pages, F.lit("beyond_page_limit"))
              .when(F.col("outcome") != F.lit(OK), F.col("outcome"))
              .when(F.col("page") > F.col("_stop"), F.lit("after_failure")))
    return (ranked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("fetch_id", "run_id", "category", "page", "status", "reason"))


def page_failure_rates(pages: DataFrame) -> DataFrame:
    """Per category: landings by outcome and the failure percentage (copies count once)."""
    from resalelens.functions.numeric import exact_ratio
    lands = first_by(classify_landings(pages), ["fetch_id"], [])
    counts = [F.count_if(F.col("outcome") == F.lit(o)).alias(f"n_{o}") for o in OUTCOMES]
    return (lands.groupBy("category").agg(F.count(F.lit(1)).alias("n_landings"), *counts)
            .select("category", "n_landings", "n_ok", "n_transport_error", "n_http_status",
                    "n_malformed", "n_empty",
                    exact_ratio((F.col("n_landings") - F.col("n_ok")) * 100, F.col("n_landings"), 1)
                    .alias("fail_pct")))
