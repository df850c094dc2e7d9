"""Delimited text export and typed bulk load.

Conventions, used both ways so that a round trip restores every value:

* a header line with the column names in table order;
* NULL is an empty unquoted field, an empty string a quoted empty field;
* leading and trailing spaces are kept, quotes are doubled;
* dates are ``yyyy-MM-dd`` and timestamps ISO-8601 with offset.
"""

from __future__ import annotations

import csv
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidemark.session import cut_lineage


NULL_MARKER = "\u0000"
#: Records in an exported file.
MOST_RECORDS = 1_000_000


def _options(sep: str) -> dict:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "dateFormat": "yyyy-MM-dd",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "encoding": "UTF-8",
        "multiLine": "true",
    }


def export_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as delimited text files with a header.  Failures raise.

    Values may hold line breaks, so a file is read by one task; files are
    kept small enough for that.
    """
    opts = _options(sep)
    opts.pop("multiLine")
    df.write.mode("errorifexists").options(**opts, maxRecordsPerFile=MOST_RECORDS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",", mode: str = "FAILFAST") -> DataFrame:
    """Read delimited files written with the conventions above, mapping
    columns to ``schema`` by position (the header line is skipped)."""
    opts = _options(sep)
    # An unquoted empty field reads as the null marker and a quoted empty
    # field as the empty value; the marker is a control character that
    # cannot occur in landed text, so the two stay apart.
    opts["nullValue"] = NULL_MARKER
    opts["emptyValue"] = ""
    return spark.read.schema(schema).options(**opts, mode=mode, enforceSchema="true").csv(path)


def load_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Parse and type every row before anything is written.

    Any field that does not fit its column's type raises during the
    checkpoint, so the caller appends either all rows or none.
    """
    return cut_lineage(read_delimited(spark, path, schema, sep))


def read_headed(spark: SparkSession, path: str, places: Callable[[list[str]], dict[str, int]], sep: str = ",") -> DataFrame:
    """Read delimited files whose headers differ as one table of texts.

    ``places`` gets the column names of a header and returns the places, from 0, of the columns that are wanted.  A
    column that a file lacks is NULL in its rows; ``present`` lists those that it has.  Each distinct header is looked
    at once, however many files there are, and all files are read by one plan.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    lines = lines.filter("start = 0").withColumn("line", F.monotonically_increasing_id())
    files = cut_lineage(lines.groupBy("file").agg(F.min_by("value", "line").alias("header")))
    headers = [r["header"] for r in files.select("header").distinct().collect()]  # one row a layout
    names = {header: next(csv.reader([header.removeprefix("\ufeff")], delimiter=sep)) for header in headers}
    found = {header: places(columns) for header, columns in names.items()}
    wanted = sorted({column for own in found.values() for column in own})
    layouts = spark.createDataFrame(
        [(header, [own.get(column) for column in wanted], sorted(own)) for header, own in found.items()],
        "header string, places array<int>, present array<string>",
    )
    schema = StructType()
    for place in range(max(map(len, names.values()), default=1)):
        schema = schema.add(f"_{place}", StringType())
    rows = read_delimited(spark, path, schema, sep, mode="PERMISSIVE").select(F.array(*schema.names).alias("cells"), F.col("_metadata.file_path").alias("file"))
    rows = rows.join(files.join(F.broadcast(layouts), "header"), "file")
    return rows.select(*(F.get("cells", F.get("places", F.lit(k))).alias(column) for k, column in enumerate(wanted)), "present")
