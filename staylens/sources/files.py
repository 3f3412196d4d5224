"""Raw snapshot files: discovery, header-safe CSV reads, manifest JSON files and link lists.

Snapshot files live at ``<root>/<city>/<YYYY>-<MM>-<source>.csv.gz``; the
city and month exist only in the path, so they become columns here. Files
of one source may order or extend their columns differently, and a
multi-file CSV read binds columns by position, so files are grouped by
their header line, each group is read on its own and the groups are
stacked by column name. Quoted line breaks are kept (multiLine). Gzip and
multi-line files are read one task per file; convert them once with
:func:`snapshots_to_parquet` and work on the Parquet copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.cleaning import parse_iso_date
from staylens.operators.ingest import MANIFEST_SCHEMA, is_json_array
from staylens.operators.ingest import SNAPSHOT_FILE as SNAPSHOT_NAME

KEY = ["city", "snapshot"]
SOURCES = ("listings", "calendar")


def discover_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot file under ``root``: path, city, snapshot (first of month) and source.

    Only the file listing is read (binaryFile with its content column pruned).
    Names that are not ``YYYY-MM-<lowercase word>.csv.gz`` are left out.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv.gz")
             .option("recursiveFileLookup", "true").load(root).select("path", F.col("_metadata.file_path").alias("encoded")))
    named = files.filter(F.regexp_extract("path", r"([^/]+)$", 1).rlike(SNAPSHOT_NAME))
    return named.select("path", *path_labels("encoded")).filter(F.col("snapshot").isNotNull())


def _decoded(name: Column) -> Column:
    """Part of a ``_metadata.file_path``, which is percent-encoded but keeps plus signs."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def path_labels(encoded: str) -> list[Column]:
    """City, snapshot and source named by a snapshot file's ``_metadata.file_path``, held in a column."""
    name = F.regexp_extract(encoded, r"([^/]+)$", 1)
    day = F.concat_ws("-", F.regexp_extract(name, SNAPSHOT_NAME, 1), F.regexp_extract(name, SNAPSHOT_NAME, 2), F.lit("01"))
    return [_decoded(F.regexp_extract(encoded, r"([^/]+)/[^/]+$", 1)).alias("city"),
            F.try_to_date(day, "yyyy-MM-dd").alias("snapshot"), F.regexp_extract(name, SNAPSHOT_NAME, 3).alias("source")]


def _headers(files: DataFrame) -> DataFrame:
    """Header line of each file (path, content), unpacked on the executors as far as its first line break."""
    def first_lines(batches):
        import zlib

        import pandas as pd
        for batch in batches:
            lines = []
            for content in batch["content"]:
                unpack, head = zlib.decompressobj(wbits=31), b""
                for start in range(0, len(content), 4096):
                    head += unpack.decompress(content[start:start + 4096])
                    if b"\n" in head or unpack.eof:
                        break
                lines.append(head.split(b"\n")[0].decode("utf-8").rstrip("\r"))
            yield pd.DataFrame({"path": batch["path"], "header": lines})
    return files.select("path", "content").mapInPandas(first_lines, "path string, header string")


def scan_snapshot(spark: SparkSession, root: str, source: str,
                  fields: list[str] | None = None) -> DataFrame:
    """Read every ``source`` snapshot file under ``root`` as text columns, bound by header name.

    ``source`` is 'listings' or 'calendar' (any case). Adds city and
    snapshot from the path; ``fields`` keeps those columns (all when None).
    All reading is Spark's, so ``root`` may be on any storage that Spark
    reaches. The driver gets file paths grouped by header, no file contents.
    """
    source = source.lower()
    if source not in SOURCES:
        raise ValueError(f"source must be one of {SOURCES}, not {source!r}")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*-{source}.csv.gz")
             .option("recursiveFileLookup", "true").load(root))
    files = files.filter(F.regexp_extract("path", r"([^/]+)$", 1).rlike(SNAPSHOT_NAME))
    groups = _headers(files).groupBy("header").agg(F.array_sort(F.collect_list("path")).alias("paths")).collect()
    if not groups:
        raise FileNotFoundError(f"no {source} files under {root}")
    parts = []
    for header, paths in sorted(groups):
        df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("inferSchema", False).csv(paths))
        cols = fields if fields is not None else df.columns
        missing = [c for c in cols if c not in df.columns]
        if missing:
            raise KeyError(f"columns {missing} not in files with header {header!r}")
        parts.append(df.select(F.col("_metadata.file_path").alias("path"), *cols))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    city, snapshot, _ = path_labels("path")
    return stacked.select(*[c for c in stacked.columns if c != "path"], city, snapshot)


def snapshots_to_parquet(df: DataFrame, path: str) -> None:
    """Write snapshot rows once as Parquet partitioned by city and snapshot (replacing those written)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*KEY).parquet(path))


def scan_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Per-city manifest files: one row per element with its position.

    They are ``<root>/<city>.json``, or ``<root>/city=<city>/`` as
    ``write_manifests`` leaves them. A file that is not a JSON array gives no rows.
    """
    files = spark.read.option("pathGlobFilter", "*.{json,txt}").option("inferSchema", False).text(root, wholetext=True)
    city = F.col("city").cast("string") if "city" in files.columns else _decoded(F.regexp_extract("_metadata.file_path", r"([^/]+)\.json$", 1))
    items = files.filter(is_json_array("value")).select(city.alias("city"), F.from_json("value", MANIFEST_SCHEMA).alias("items"))
    return items.select("city", F.posexplode("items").alias("pos", "item")).select(
        "city", F.col("pos").cast("int"), F.col("item.url").alias("url"),
        parse_iso_date("item.date").alias("date"), F.col("item.file").alias("file"))


def scan_link_list(spark: SparkSession, path: str) -> DataFrame:
    """The archive link list CSV (Link, Region, Data and any other columns, as text)."""
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)


def local_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files already present under ``root``: city, file_name, size_bytes, modified_at.

    Only the listing is read; zero-byte files are not listed by the source,
    so an empty download is planned again.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    return files.select(
        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("city"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
