"""Load raw snapshot files into typed listings and calendar tables.

Files lie at ``<root>/<city>/<YYYY>-<MM>-<source>.csv.gz`` and order their
columns as they like. The first record of each file is read on its own and tells
at which places the expected columns stand. Spark then reads all files as unnamed
text fields, no more than the widest file has, and picks those places. City and
month come from the path.

Text stays as it is, white space and line breaks included. A field that is
exactly empty, N/A, NA, NaN or null is null. In number columns commas separate
thousands, and text that is no number is null. A file without an expected column
ends the job with an error that names both; a file without records gives no rows.
"""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from staylens.functions.cleaning import MISSING_TOKENS
from staylens.sinks.writers import KEY, write_partitions
from staylens.sources.files import discover_snapshots, path_labels

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMNS = {
    "listings": {"id": "bigint", "last_scraped": "string", "name": "string", "host_id": "bigint", "host_response_rate": "string",
                 "host_is_superhost": "string", "neighbourhood": "string", "room_type": "string", "accommodates": "int",
                 "bedrooms": "double", "price": "string", "minimum_nights": "int", "number_of_reviews": "int",
                 "review_scores_rating": "string"},
    "calendar": {"listing_id": "bigint", "date": "string", "available": "string", "price": "string", "adjusted_price": "string",
                 "minimum_nights": "int", "maximum_nights": "int"},
}
HEAD = 1 << 16  # bytes of a packed file in which its first record ends


def column_names(files: DataFrame) -> DataFrame:
    """path (percent-encoded), city, snapshot and ``names``, the first record, of each binary file. Only the start of a file is unpacked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = []
            for head in batch.column("head"):
                with gzip.open(io.BytesIO(head.as_py()), "rt", encoding="utf-8-sig", newline="") as text:
                    names.append(next(csv.reader(text), []))
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(names, pa.list_(pa.string()))], ["path", "names"])

    heads = files.select(F.col("_metadata.file_path").alias("path"), F.substring("content", 1, HEAD).alias("head"))
    city, snapshot, _ = path_labels("path")
    return heads.mapInArrow(run, "path string, names array<string>").select("path", city, snapshot, "names")


def load_snapshots(spark: SparkSession, root: str, source: str, wanted: list[tuple[str, dt.date]] | None = None) -> DataFrame:
    """Typed rows of every ``source`` file ('listings' or 'calendar') under ``root``, with city and snapshot.

    ``wanted`` lists the cities and months to load instead of all; one
    without a file is an error.
    """
    if source not in COLUMNS:
        raise ValueError(f"source must be one of {sorted(COLUMNS)}, not {source!r}")
    found = discover_snapshots(spark, root).filter(F.col("source") == source)
    if wanted is not None:
        asked = spark.createDataFrame([(city, month.replace(day=1)) for city, month in wanted], "city string, snapshot date")
        found = asked.distinct().join(found, KEY, "left")
    files = found.select(*KEY, "path").collect()
    missing = sorted(f"{row['city']} {row['snapshot']:%Y-%m}" for row in files if row["path"] is None)
    if missing or not files:
        raise FileNotFoundError(f"no {source} file under {root} for {', '.join(missing) or 'any city'}")

    def read(kind: str, **options: object) -> DataFrame:
        if wanted is not None:
            return spark.read.load([row["path"] for row in files], kind, **options)
        return spark.read.load(root, kind, pathGlobFilter=f"*-{source}.csv.gz", recursiveFileLookup=True, **options)

    types, places, width = COLUMNS[source], [], 1
    for path, city, snapshot, names in column_names(read("binaryFile")).filter("snapshot is not null").collect():
        absent = [name for name in types if name not in names]
        if names and absent:
            raise ValueError(f"{path} has no column {', '.join(absent)}")
        if names:
            places.append((path, city, snapshot, [names.index(name) for name in types]))
            width = max(width, len(names))
    fields = StructType([StructField(f"field{i}", StringType()) for i in range(width)])
    records = read("csv", schema=fields, header=True, multiLine=True, escape='"', enforceSchema=True)
    given = records.select(F.col("_metadata.file_path").alias("path"), F.array(*fields.names).alias("fields"))
    places = spark.createDataFrame(places, "path string, city string, snapshot date, places array<int>")
    text = given.join(F.broadcast(places), "path").select(
        *KEY, *[F.get("fields", F.col("places")[i]).alias(name) for i, name in enumerate(types)])

    def value(name: str, kind: str) -> F.Column:
        given = F.when(~F.col(name).isin(MISSING_TOKENS), F.col(name))
        if kind != "string":  # most numbers are plain; the others cost far more to read
            number = F.translate(given, ",", "")
            number = number if kind == "double" else number.try_cast("decimal(38,9)")
            given = F.coalesce(given.try_cast(kind), number.try_cast(kind))
        return given.alias(name)

    return text.select(*KEY, *(value(name, kind) for name, kind in types.items()))


def store_snapshots(spark: SparkSession, root: str, listings_path: str, calendar_path: str,
                    wanted: list[tuple[str, dt.date]] | None = None) -> None:
    """Load the listings and calendar files into two tables, partitioned by city and snapshot; only loaded partitions are replaced."""
    for source, path in (("listings", listings_path), ("calendar", calendar_path)):
        write_partitions(load_snapshots(spark, root, source, wanted), path, KEY)
