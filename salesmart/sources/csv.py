"""Headed CSV: raw invoice lines in, reports out and back.

Text is kept exactly as written: leading/trailing spaces are not trimmed,
quotes are doubled inside quoted fields (``escape='"'``) and the encoding is
UTF-8.  Spark's CSV writer trims whitespace by default, so every write here
turns that off.
"""

from __future__ import annotations

import csv
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from salesmart.schema import PRICE_TYPE

# Source headers of the shop export and the columns they feed.
SOURCE_HEADERS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}
SCANNED_TYPES = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "string",
    "price": PRICE_TYPE,
    "customer_id": "string",
    "country": "string",
}

# Headers the reports cannot do without; the others read as null when a file lacks them.
REQUIRED_HEADERS = ("Invoice", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country")

# Where Spark puts the text of a line that has more or fewer fields than the header.
MALFORMED = "_malformed"

READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Files whose first lines are read at once.
OPENERS = 32


def scan_lines_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Raw invoice lines from headed CSV, bound by header name into fixed types.

    Every field is read as text (no type inference, so no extra pass over the
    files), then the known headers are selected by name and cast: column order
    and extra columns do not matter, and may differ between files.  Blank lines
    are skipped, also before the header.  ``multiline`` allows line breaks inside
    quoted fields.  A file that holds such breaks is read by one task; others are
    divided among tasks.
    """
    return scan_files(spark, file_headers(spark, spark.read.text(path).inputFiles()), multiline)


def file_headers(spark: SparkSession, files: list[str]) -> dict[str, tuple[str, ...]]:
    """The header fields of each file, from its first line that is not blank; none for an empty file.

    Only the beginning of each file is read.
    """
    with ThreadPool(OPENERS) as pool:
        lines = pool.map(lambda name: _first_line(spark, name), files)
    return {name: tuple(next(csv.reader([line]), ())) for name, line in zip(files, lines)}


def _first_line(spark: SparkSession, name: str) -> str:
    jvm = spark._jvm
    file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        while (line := lines.readLine()) is not None:
            if line.removeprefix("\ufeff").strip():
                return line.removeprefix("\ufeff")
        return ""
    finally:
        lines.close()


def scan_files(spark: SparkSession, headers: dict[str, tuple[str, ...]], multiline: bool = False, extra: dict[str, Column] | None = None) -> DataFrame:
    """The lines of files with known headers: one scan for each order of columns.  ``extra`` adds columns to each."""
    path = lambda name: spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name)).toString()
    headed = {path(name): header for name, header in headers.items() if header}
    if not headed:
        raise ValueError("none of the CSV files has a header")
    whole = {path(name) for name in _indivisible(spark, list(headed))} if multiline else set()
    by_header: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for name, header in headed.items():
        by_header.setdefault((header, name in whole), []).append(name)
    return reduce(DataFrame.unionByName, [_scan_files(spark, files, header, broken, extra or {}) for (header, broken), files in by_header.items()])


def _indivisible(spark: SparkSession, files: list[str]) -> list[str]:
    """The files that hold line breaks inside fields, or quotes that leave this open; each line of the others is a row.

    Such a line has quotes only around whole fields, or doubled within these, and all lines of its file end alike.
    """
    value = F.col("value")
    quotes = F.regexp_replace(F.replace(value, F.lit('""'), F.lit("")), '(^|,)"[^"]*"(?=,|\r?$)', "$1")
    unclear = (value.contains('"') & quotes.contains('"')) | (value.contains("\r") & (F.instr(value, "\r") < F.length(value)))
    lines = spark.read.option("lineSep", "\n").text(files).groupBy(F.col("_metadata.file_path").alias("name")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(value.endswith("\r")).alias("returns"), F.count_if(unclear).alias("unclear")
    )
    return [row.name for row in lines.where("unclear > 0 OR returns NOT IN (0, lines)").collect()]


def _scan_files(spark: SparkSession, files: list[str], header: tuple[str, ...], multiline: bool, extra: dict[str, Column]) -> DataFrame:
    missing = [h for h in REQUIRED_HEADERS if h not in header]
    if missing:
        raise ValueError(f"CSV at {files} lacks the columns {missing}")
    # Columns are read by position: Spark would take a first line of blanks for the header.
    fields = [T.StructField(f"_{k}", T.StringType()) for k in range(len(header))]
    schema = T.StructType([*fields, T.StructField(MALFORMED, T.StringType())])
    options = {**READ_OPTIONS, "header": "false", "multiLine": multiline, "columnNameOfCorruptRecord": MALFORMED}
    raw = spark.read.options(**options).schema(schema).csv(files)
    found = {h: F.col(f"_{header.index(h)}") for h in SOURCE_HEADERS if h in header}
    is_header = reduce(Column.__and__, [F.coalesce(field == h, F.lit(False)) for h, field in found.items()])
    is_blank = F.coalesce(F.trim(MALFORMED) == "", F.lit(False))
    columns = [found.get(h, F.lit(None)).cast(SCANNED_TYPES[name]).alias(name) for h, name in SOURCE_HEADERS.items()]
    return raw.where(~is_header & ~is_blank).select(*(value.alias(name) for name, value in extra.items()), *columns)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV folder at ``path``; fails if ``path`` already exists.

    ``single_file`` coalesces to one part file, meant for small reports only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headed CSV folder with a declared schema (raises if the path is missing)."""
    return spark.read.options(**READ_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def is_missing_path(error: Exception) -> bool:
    return isinstance(error, AnalysisException) and "PATH_NOT_FOUND" in str(error)
