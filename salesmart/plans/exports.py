"""One table of raw lines from a folder that gets a new CSV export every month.

An export is an entry of the folder: a file, or a folder of files.  A load takes the exports that are new, writes their
lines to a folder of its own, and last a log entry for each export.  Lines without a log entry do not count, so a load
that stops halfway leaves nothing behind that the next one would double.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.csv import SCANNED_TYPES, SOURCE_HEADERS, file_headers, is_missing_path, scan_files

LOG_SCHEMA = "export string, load string"
MONTH = "[0-9]{4}-(?:0[1-9]|1[0-2])"


@dataclass
class LoadedExports:
    """What a load did: the exports whose lines it added, and those it refused with the headers that they lack."""

    loaded: list[str]
    refused: dict[str, list[str]]


class ExportTable:
    """The lines of all exports loaded so far, stored below ``root``.  One load runs at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def log(self) -> DataFrame:
        """Each loaded export and the load that took it."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/loaded")
        except Exception as error:
            if is_missing_path(error):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def load(self, folder: str) -> LoadedExports:
        """Add the lines of the exports in ``folder`` that were not loaded before.

        An export is known by its name.  If one of its files lacks a needed header, the whole export is refused and
        the others are loaded; it is tried again by the next load.
        """
        jvm = self.spark._jvm
        depth = jvm.org.apache.hadoop.fs.Path(folder).depth()
        known = {row.export for row in self.log().collect()}
        files: dict[str, str] = {}
        for name in self.spark.read.option("recursiveFileLookup", True).text(folder).inputFiles():
            export = jvm.java.net.URI(name).getPath().split("/")[depth + 1]
            if export not in known:
                files[name] = export
        headers = file_headers(self.spark, list(files))
        refused: dict[str, list[str]] = {}
        for name, header in headers.items():
            missing = [h for h in SOURCE_HEADERS if h not in header]
            if missing:
                refused[files[name]] = missing
        taken = {name: header for name, header in headers.items() if files[name] not in refused}
        loaded = sorted({files[name] for name in taken})
        if loaded:
            load = uuid.uuid4().hex
            lines = scan_files(self.spark, taken, multiline=True, extra={"source_month": _month(depth)})
            lines.write.parquet(f"{self.root}/lines/load={load}")
            entries = self.spark.createDataFrame([(name, load) for name in loaded], LOG_SCHEMA)
            entries.coalesce(1).write.mode("append").json(f"{self.root}/loaded")
        return LoadedExports(loaded, refused)

    def lines(self) -> DataFrame:
        """All lines loaded so far: ``source_month`` (the yyyy-MM in the export's name) and the raw columns."""
        schema = ", ".join(f"{name} {kind if isinstance(kind, str) else kind.simpleString()}" for name, kind in SCANNED_TYPES.items())
        schema = f"source_month string, {schema}"
        loads = sorted({row.load for row in self.log().select("load").distinct().collect()})
        if not loads:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.root}/lines/load={load}" for load in loads]
        return self.spark.read.schema(schema).parquet(*folders)


def _month(depth: int) -> Column:
    """The month in the name of the export that a line was read from."""
    path = F.regexp_replace(F.col("_metadata.file_path"), "^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?", "")
    month = F.regexp_extract(F.element_at(F.split(path, "/"), depth + 2), f"({MONTH})", 1)
    return F.when(month != "", month)
