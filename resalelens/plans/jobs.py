"""End-to-end jobs: collection, exports, publishing and the report suite.

Each job reads landed tables, runs operators as one lazy plan per output, and stores its
results under lasting names (see sinks.tables), each run replacing the one before. A result
that later steps read again is written once and read back, so the plan behind it runs once.
`source` names where the data come from; results of different sources are kept apart.
"""

import secrets
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalelens.operators import cleaning, collection, dashboard, pages, reports
from resalelens.operators.dedup import dedup_listings, first_by
from resalelens.operators.flatten import BUILT_COLUMNS, build_listings, flatten_page_nodes
from resalelens.operators.sharing import shareable_listings
from resalelens.schemas import ARRIVAL, LISTING_ROWS
from resalelens.sinks.csv_export import publish_export, publish_shared
from resalelens.sinks.tables import merge, publish
from resalelens.sources import exports


@dataclass
class CollectionResult:
    """What a collection job stored, and its closing report."""
    listings: DataFrame
    export_path: str | None = None
    lines: DataFrame | None = None
    quarantine: DataFrame | None = None
    category_counts: DataFrame | None = None
    totals: DataFrame | None = None
    preview: DataFrame | None = None


def build_listings_strict_job(landed_pages: DataFrame, source: str = "") -> CollectionResult:
    """Scripted collection: strict page policy, first arrival per listing, stored as
    `collected_listings`; rejected landings are stored with their reason."""
    built = build_listings(landed_pages, pages.STRICT, dedup=True).select(*BUILT_COLUMNS)
    return CollectionResult(listings=publish(built, "collected_listings", source=source),
                            quarantine=publish(pages.quarantined_pages(landed_pages), "quarantined_pages", source=source))


def build_listings_lenient_job(landed_pages: DataFrame, source: str = "") -> CollectionResult:
    """Browser collection: lenient page policy, every sighting kept, exported in the
    browser layout."""
    rows = publish(flatten_page_nodes(landed_pages, pages.LENIENT), "collected_sightings", source=source)
    export, lines = publish_export(rows, "browser_collection", "browser", source)
    return CollectionResult(listings=rows, export_path=export, lines=lines)


def collect_to_csv_job(landed_pages: DataFrame, preview_rows: int = 5, source: str = "") -> CollectionResult:
    """The scripted collector end to end: build, export as the scripted CSV layout, and store the
    closing report: listings per category, totals and the first listings in arrival order."""
    result = build_listings_strict_job(landed_pages, source)
    result.export_path, result.lines = publish_export(result.listings, "script_collection", "script", source)
    result.category_counts = publish(collection.category_listing_counts(landed_pages), "collection_category_counts", source=source)
    result.totals = publish(collection.collection_totals(result.listings), "collection_totals", source=source)
    result.preview = publish(result.listings.orderBy(*ARRIVAL).limit(preview_rows), "collection_preview", source=source)
    return result


def export_listings_csv(listings: DataFrame, layout: str, source: str = "") -> tuple[str, DataFrame]:
    """Write listing rows in a collector layout, replacing the previous export of that layout."""
    return publish_export(listings, f"{layout}_listings", layout, source)


def publish_listing_table(listings: DataFrame, name: str = "listings", source: str = "") -> DataFrame:
    """Store listing rows partitioned by category and register them as `name`."""
    return publish(listings.select(*LISTING_ROWS.fieldNames()), name, partition_by=("category",),
                   schema=LISTING_ROWS, source=source)


SEVEN_REPORTS = (
    ("market_overview", reports.market_overview),
    ("subcategory_performance", reports.subcategory_performance),
    ("brand_discounts", reports.brand_discounts),
    ("priciest_per_subcategory", reports.priciest_per_subcategory),
    ("price_opportunities", reports.price_opportunities),
    ("condition_comparison", reports.condition_comparison),
    ("top_deals", reports.top_deals),
)


def report_suite_job(listings: DataFrame, source: str = "") -> DataFrame:
    """Publish one version of the listing table, run the seven reports over it, store each
    report as its own table and return (report, n_rows)."""
    return store_reports(publish_listing_table(listings, source=source), "report", source)


def store_reports(table: DataFrame, prefix: str, source: str = "") -> DataFrame:
    """Store each of the seven reports over a stored table as `prefix`_name; returns (report, n_rows)."""
    counts = []
    for name, report in SEVEN_REPORTS:
        stored = publish(report(table), f"{prefix}_{name}", source=source)
        counts.append(stored.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("report"), "n_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("report", F.col("n_rows").cast("bigint"))


def collect_to_dashboard_job(landed_pages: DataFrame, source: str = "") -> DataFrame:
    """The whole project in one run: landed pages to stored listings, CSV export, closing report, the seven
    reports and the data of the dashboard's charts, which it returns. All of them describe the same
    stored listings, and replace those of the run before."""
    listings = collect_to_csv_job(landed_pages, source=source).listings
    store_reports(listings, "dashboard", source)
    return publish(dashboard.chart_data(listings), "dashboard_charts", source=source)


def clean_listing_table_job(listings: DataFrame, source: str = "") -> DataFrame:
    """Store the repaired listings as `clean_listings`, and rows without a usable price as `unpriced_listings`."""
    publish(cleaning.unpriced_listings(listings), "unpriced_listings", source=source)
    return publish(cleaning.clean_listings(listings), "clean_listings", source=source)


def share_listings_job(listings: DataFrame, secret: str | None = None, source: str = "") -> DataFrame:
    """Write the listings without their sellers as a CSV file set for publication; returns the rows.

    Keys stay the same from one export to the next only if `secret` does. Without one, each run draws its own.
    """
    shared = shareable_listings(dedup_listings(listings), secret or secrets.token_hex(32))
    return publish_shared(shared, "shareable_listings", source)


def load_listing_exports_job(export_lines: DataFrame, source: str = "") -> tuple[DataFrame, DataFrame]:
    """Parse exported CSV lines. Rejected lines are stored as `rejected_export_lines`, and files whose
    header is not that of their layout as `export_header_faults`. Returns the parsed rows and the
    rejected lines."""
    classified = exports.classify_lines(export_lines)
    publish(exports.file_headers(export_lines).where("not is_valid").drop("is_valid"), "export_header_faults", source=source)
    return exports.parse_listing_lines(classified), publish(exports.rejected_lines(classified), "rejected_export_lines", source=source)


def import_listing_exports_job(export_lines: DataFrame, source: str = "") -> DataFrame:
    """Import exported CSV files into the lasting table `imported_listings`; returns it.

    Files may come one by one, in any order and again: the table keeps each id's first row by file
    name and line. Only files with the header of their layout count. What was set aside collects in
    `import_rejected_lines` and `import_header_faults`.
    """
    classified, headers = exports.classify_lines(export_lines), exports.file_headers(export_lines)
    merge(exports.rejected_lines(classified), "import_rejected_lines", lambda t: first_by(t, ["file_name", "line_no"], ["line"]), source)
    merge(headers.where("not is_valid").drop("is_valid"), "import_header_faults", lambda t: first_by(t, ["file_name"], ["layout", "header"]), source)
    return merge(exports.importable_listings(classified, headers), "imported_listings", exports.first_imported, source)
