"""Ingest bookkeeping: published file lists, fetch plans, link ledgers and the local catalog.

The download side of the project (crawling the index page, transferring
files) stays outside Spark. What is data work lives here: turning stored
index pages and manifests into rows, deciding what still has to be fetched,
and recording the status of every link, for all cities in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import cleaning as C
from staylens.functions import html_tables

MANIFEST_SCHEMA = "array<struct<url:string,date:string,city:string,file:string>>"


# ---------------------------------------------------------------- index pages

def page_table_rows(pages: DataFrame) -> DataFrame:
    """Every table (row_pos -1) and tbody row of every page, parsed on the executors."""
    return (pages.select("page_id", "fetched_at", "html")
            .mapInPandas(html_tables.page_rows, html_tables.ROW_SCHEMA))


def _classified(rows: DataFrame) -> DataFrame:
    prefix = html_tables.CITY_TABLE_PREFIX
    is_city = F.coalesce(F.col("table_class").startswith(prefix), F.lit(False))
    return rows.withColumns({
        "is_city_table": is_city,
        "city": F.when(is_city, F.expr(f"substring(table_class, {len(prefix) + 1})")),
        "date": C.parse_compile_date("first_cell"),
    })


def _is_kept() -> Column:
    return (F.col("is_city_table") & F.coalesce(F.col("first_cell") != "N/A", F.lit(False))
            & F.col("href").isNotNull() & F.col("date").isNotNull())


def extract_manifest(pages: DataFrame) -> DataFrame:
    """Per city, the file list of its last table by (fetched_at, page_id, table position).

    Rows marked 'N/A', rows without a link and rows with an unparseable date
    are skipped; pos numbers the kept rows of the table in page order.
    """
    return manifest_from_rows(page_table_rows(pages))


def manifest_from_rows(table_rows: DataFrame) -> DataFrame:
    """extract_manifest over rows already read from the pages (see :func:`page_table_rows`)."""
    rows = _classified(table_rows).filter(F.col("is_city_table"))
    kept = F.when(_is_kept(), F.struct("row_pos", "href", "date", "file"))
    tables = rows.groupBy("city", "fetched_at", "page_id", "table_pos").agg(F.collect_list(kept).alias("items"))
    last = tables.groupBy("city").agg(
        F.max_by("items", F.struct("fetched_at", "page_id", "table_pos")).alias("items"))
    return last.select("city", F.posexplode(F.array_sort("items")).alias("pos", "item")).select(
        "city", "pos", F.col("item.href").alias("url"), "item.date", "item.file")


def extract_skips(pages: DataFrame) -> DataFrame:
    """Counts of what extraction skipped: tables that are not city tables, and rows of city tables."""
    c = _classified(page_table_rows(pages))
    city_row = F.col("is_city_table")
    return c.agg(
        F.count_distinct(F.when(~city_row, F.struct("page_id", "table_pos"))).alias("skipped_tables"),
        F.count_if(city_row & (F.col("first_cell") == "N/A")).alias("undated_rows"),
        F.count_if(city_row & (F.col("row_pos") >= 0) & F.col("href").isNull()).alias("rows_without_link"),
        F.count_if(city_row & (F.col("first_cell") != "N/A") & F.col("date").isNull())
        .alias("rows_bad_date"),
    )


def publication_rows(pages: DataFrame) -> DataFrame:
    """Kept rows of every city table of every page (not only the last table per city)."""
    return _classified(page_table_rows(pages)).filter(_is_kept())


def publication_timeline(pages: DataFrame) -> DataFrame:
    """Per city and compile date: files listed, first page fetch showing it, days since the previous date."""
    rows = publication_rows(pages)
    per_date = rows.groupBy("city", "date").agg(
        F.countDistinct("file").alias("files"), F.min("fetched_at").alias("first_seen"))
    w = Window.partitionBy("city").orderBy("date")
    return per_date.select(
        "city", "date", "files", "first_seen",
        F.datediff("date", F.lag("date").over(w)).cast("int").alias("days_since_previous"),
    )


# ---------------------------------------------------------------- manifests

STRICT = {"allowSingleQuotes": "false"}


def is_json_array(c: Column | str) -> Column:
    """True when text is exactly one valid JSON array.

    ``from_json`` alone also reads a single object, and an array with text
    after it. Here the text is followed by a second element inside an outer
    array, which only reads as two elements if the text is one whole value.
    """
    text = F.col(c) if isinstance(c, str) else c
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(', "end"]')), "array<string>", STRICT)
    whole = (F.size(pair) == 2) & (F.element_at(pair, -1) == "end")
    return F.coalesce(F.ltrim(text, F.lit(C.WHITESPACE)).startswith("[") & whole, F.lit(False))


def manifest_entries(docs: DataFrame) -> DataFrame:
    """One row per element of every manifest body that is a valid JSON array, position kept."""
    parsed = docs.filter(is_json_array("body")).select(
        "doc_id", "city", "written_at", F.from_json("body", MANIFEST_SCHEMA, STRICT).alias("items"))
    return parsed.select(
        "doc_id", "city", "written_at", F.posexplode("items").alias("pos", "item"),
    ).select(
        "doc_id", "city", "written_at", F.col("pos").cast("int").alias("pos"),
        F.col("item.url").alias("url"), C.parse_iso_date(F.col("item.date")).alias("date"),
        F.col("item.file").alias("file"),
    )


def invalid_manifests(docs: DataFrame) -> DataFrame:
    """Manifest writes whose body is not a JSON array."""
    return (docs.filter(~is_json_array("body"))
            .select("doc_id", "city", "written_at"))


def latest_manifests(docs: DataFrame) -> DataFrame:
    """Per city, the latest valid manifest write (ties: larger doc_id)."""
    valid = docs.filter(is_json_array("body"))
    latest = valid.groupBy("city").agg(F.max(F.struct("written_at", "doc_id")).alias("w"))
    return latest.select("city", F.col("w.doc_id").alias("doc_id"))


def destination_name(date_col, file_col):
    """Destination file of a manifest element: yyyy-MM of its date, '-', the file name trimmed."""
    return F.concat_ws("-", F.date_format(date_col, "yyyy-MM"), C.strip_ws(file_col))


def latest_manifest_entries(docs: DataFrame) -> DataFrame:
    """Elements of each city's latest valid manifest, with their destination file name."""
    latest = latest_manifests(docs)
    entries = manifest_entries(docs).join(latest.select("doc_id"), "doc_id", "left_semi")
    return (entries.filter(F.col("date").isNotNull())
            .withColumn("file_name", destination_name("date", "file")))


def _first_per_destination(entries: DataFrame) -> DataFrame:
    first = entries.groupBy("city", "file_name").agg(
        F.min(F.struct("pos", "url", "date")).alias("e"))
    return first.select("city", "file_name", F.col("e.url").alias("url"),
                        F.col("e.date").alias("date"), F.col("e.pos").alias("pos"))


def on_disk(local_files: DataFrame) -> DataFrame:
    """Local files that hold data (size above zero)."""
    return local_files.filter(F.col("size_bytes") > 0).select("city", "file_name")


def fetch_plan(docs: DataFrame, local_files: DataFrame) -> DataFrame:
    """One link per destination file of the latest manifests that is not already on disk."""
    first = _first_per_destination(latest_manifest_entries(docs))
    return first.join(on_disk(local_files), ["city", "file_name"], "left_anti")


def failed_links(attempts: DataFrame) -> DataFrame:
    """Links with attempts, none of them successful."""
    return (attempts.groupBy("Link").agg(F.max(F.col("ok").cast("int")).alias("any_ok"))
            .filter(F.col("any_ok") == 0).select(F.col("Link").alias("url")))


def fetch_plan_retry(docs: DataFrame, local_files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Fetch plan that passes over links known to fail, so the next link for the file is chosen."""
    entries = latest_manifest_entries(docs).join(failed_links(attempts), "url", "left_anti")
    return _first_per_destination(entries).join(on_disk(local_files), ["city", "file_name"],
                                                 "left_anti")


def destination_collisions(docs: DataFrame) -> DataFrame:
    """Destinations of the latest manifests that two or more elements map to."""
    entries = latest_manifest_entries(docs)
    grouped = entries.groupBy("city", "file_name").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.array_sort(F.collect_list(F.struct("pos", "url"))).alias("items"),
    ).filter(F.col("n_links") >= 2)
    return grouped.select(
        "city", "file_name", "n_links",
        F.array_distinct(F.transform("items", lambda x: x["url"])).alias("urls"),
        F.col("items")[0]["url"].alias("kept_url"),
    )


def manifest_changes(docs: DataFrame) -> DataFrame:
    """Links added or dropped between consecutive valid manifest writes of a city."""
    valid = docs.filter(is_json_array("body")).select(
        "doc_id", "city", "written_at")
    w = Window.partitionBy("city").orderBy("written_at", "doc_id")
    pairs = (valid.withColumn("previous_doc_id", F.lag("doc_id").over(w))
             .filter(F.col("previous_doc_id").isNotNull()).select("city", "doc_id", "previous_doc_id"))
    urls = manifest_entries(docs).select("doc_id", "url").distinct()
    now = pairs.join(urls, "doc_id")
    before = pairs.join(urls.withColumnRenamed("doc_id", "previous_doc_id"), "previous_doc_id")
    both = now.withColumn("in_now", F.lit(True)).join(
        before.withColumn("in_before", F.lit(True)), ["city", "doc_id", "previous_doc_id", "url"],
        "full_outer")
    changed = both.filter(F.col("in_now").isNull() | F.col("in_before").isNull())
    return changed.select(
        "city", "doc_id", "previous_doc_id", "url",
        F.when(F.col("in_before").isNull(), F.lit("added")).otherwise(F.lit("removed"))
        .alias("change"),
    )


# ---------------------------------------------------------------- archive links

def link_destinations(links: DataFrame) -> DataFrame:
    """Links with the last yyyy-MM in the URL and the destination Region/yyyy-MM-Data.csv.gz."""
    ym = C.last_year_month("Link")
    return links.withColumn("year_month", ym).withColumn(
        "destination", F.concat(F.col("Region"), F.lit("/"), F.col("year_month"), F.lit("-"),
                                F.col("Data"), F.lit(".csv.gz")))


def link_outcomes(attempts: DataFrame) -> DataFrame:
    """Per link: whether any attempt succeeded (links never tried are absent)."""
    return attempts.groupBy("Link").agg(F.max(F.col("ok").cast("int")).alias("any_ok"))


def ingest_ledger(links: DataFrame, local_files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Status of every archive link row: exists, downloaded, error, or null when never tried."""
    dest = link_destinations(links)
    local = local_files.select(
        F.col("city").alias("Region"), "file_name", F.lit(True).alias("present")).distinct()
    joined = (dest.withColumn("file_name", F.concat(F.col("year_month"), F.lit("-"), F.col("Data"),
                                                    F.lit(".csv.gz")))
              .join(local, ["Region", "file_name"], "left")
              .join(link_outcomes(attempts), "Link", "left"))
    result = (F.when(F.col("year_month").isNull(), F.lit("error"))
              .when(F.col("present"), F.lit("exists"))
              .when(F.col("any_ok") == 1, F.lit("downloaded"))
              .when(F.col("any_ok") == 0, F.lit("error")))
    passthrough = [c for c in links.columns]
    return joined.select(*passthrough, "year_month", "destination", result.alias("result"))


def fetch_retry_stats(attempts: DataFrame) -> DataFrame:
    """Transfer reliability per mirror host."""
    per_link = attempts.groupBy(C.url_host("Link").alias("host"), "Link").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min_by("ok", F.struct("attempted_at", "attempt_id")).alias("first_ok"),
        F.max(F.col("ok").cast("int")).alias("any_ok"),
        F.count_if(F.col("http_status").isNull()).alias("no_response"),
    )
    return per_link.groupBy("host").agg(
        F.sum("attempts").alias("attempts"),
        F.count(F.lit(1)).alias("links"),
        F.count_if(F.col("first_ok")).alias("first_try_ok"),
        F.count_if(F.col("any_ok") == 1).alias("eventually_ok"),
        F.count_if(F.col("any_ok") == 0).alias("never_ok"),
        F.sum("no_response").alias("no_response"),
    )


# ---------------------------------------------------------------- local files

SNAPSHOT_FILE = r"^([0-9]{4})-([0-9]{2})-([a-z]+)\.csv\.gz$"


def snapshot_catalog(local_files: DataFrame) -> DataFrame:
    """City months with any snapshot file on disk, and whether listings and calendar are both there."""
    named = local_files.filter(F.col("file_name").rlike(SNAPSHOT_FILE)).select(
        "city",
        F.try_to_date(F.concat(F.regexp_extract("file_name", SNAPSHOT_FILE, 1), F.lit("-"),
                               F.regexp_extract("file_name", SNAPSHOT_FILE, 2), F.lit("-01")),
                      "yyyy-MM-dd").alias("snapshot"),
        F.regexp_extract("file_name", SNAPSHOT_FILE, 3).alias("source"),
    ).filter(F.col("snapshot").isNotNull())
    cat = named.groupBy("city", "snapshot").agg(
        F.array_sort(F.collect_set("source")).alias("sources"))
    return cat.select(
        "city", "snapshot",
        F.array_contains("sources", "listings").alias("has_listings"),
        F.array_contains("sources", "calendar").alias("has_calendar"),
        "sources",
        (F.array_contains("sources", "listings") & F.array_contains("sources", "calendar"))
        .alias("complete"),
    )


def load_plan(local_files: DataFrame, listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Snapshot files on disk with no loaded rows ('load'), or changed after their last load ('reload').

    Empty files and names other than ``YYYY-MM-listings.csv.gz`` and
    ``YYYY-MM-calendar.csv.gz`` don't count. Each table is read for its city,
    snapshot and loaded_at only, and summed up per city and month.
    """
    files = local_files.filter((F.col("size_bytes") > 0) & F.col("file_name").rlike(SNAPSHOT_FILE)).select(
        "city", "file_name", F.try_to_date(F.concat(F.substring("file_name", 1, 7), F.lit("-01")), "yyyy-MM-dd").alias("snapshot"),
        F.regexp_extract("file_name", SNAPSHOT_FILE, 3).alias("source"), "modified_at")
    loaded = [table.groupBy("city", F.trunc("snapshot", "month").alias("snapshot")).agg(F.max("loaded_at").alias("last_loaded"))
              .withColumn("source", F.lit(source)) for source, table in (("listings", listings), ("calendar", calendar))]
    known = files.filter(F.col("snapshot").isNotNull() & F.col("source").isin("listings", "calendar"))
    plan = known.join(loaded[0].unionByName(loaded[1]), ["city", "snapshot", "source"], "left")
    action = F.when(F.col("last_loaded").isNull(), "load").when(F.col("modified_at") > F.col("last_loaded"), "reload")
    return plan.withColumn("action", action).filter("action is not null").select(
        "city", "file_name", "snapshot", "source", "action", "modified_at", "last_loaded")


def published_vs_local(docs: DataFrame, local_files: DataFrame, links: DataFrame,
                       attempts: DataFrame) -> DataFrame:
    """Every published destination of every valid manifest: on disk, fetched, or missing."""
    published = (manifest_entries(docs).filter(F.col("date").isNotNull())
                 .select("city", destination_name("date", "file").alias("file_name"))
                 .filter(F.col("file_name").endswith(".csv.gz")).distinct())
    disk = on_disk(local_files).distinct().withColumn("on_disk", F.lit(True))
    ok_links = link_outcomes(attempts).filter(F.col("any_ok") == 1).select("Link")
    fetched = (link_destinations(links).join(ok_links, "Link", "left_semi")
               .filter(F.col("year_month").isNotNull())
               .select(F.col("Region").alias("city"),
                       F.concat(F.col("year_month"), F.lit("-"), F.col("Data"), F.lit(".csv.gz"))
                       .alias("file_name"))
               .distinct().withColumn("fetched", F.lit(True)))
    out = published.join(disk, ["city", "file_name"], "left").join(fetched, ["city", "file_name"],
                                                                   "left")
    on_d = F.coalesce(F.col("on_disk"), F.lit(False))
    got = F.coalesce(F.col("fetched"), F.lit(False))
    return out.select(
        "city", "file_name", on_d.alias("on_disk"), got.alias("fetched"),
        F.when(on_d, F.lit("on_disk")).when(got, F.lit("fetched")).otherwise(F.lit("missing"))
        .alias("status"),
    )


def snapshot_gaps(calendar: DataFrame) -> DataFrame:
    """Months missing between consecutive snapshots of each city."""
    snaps = calendar.select("city", "snapshot").distinct()
    w = Window.partitionBy("city").orderBy("snapshot")
    return (snaps.withColumn("previous_snapshot", F.lag("snapshot").over(w))
            .filter(F.col("previous_snapshot").isNotNull())
            .select("city", "snapshot", "previous_snapshot",
                    (C.months_apart("snapshot", "previous_snapshot") - 1).alias("missing_months")))
