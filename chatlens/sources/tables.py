"""Reading the Parquet tables a deployment keeps under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a table in full; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def stream_path(path: str) -> str:
    """A path a file stream source accepts for ``path``.

    A stream source lists a folder; a single file is addressed through a
    one-alternative glob (``{name}``) that matches exactly that file.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    if "." in name and not any(ch in name for ch in "{}[]*?"):
        return f"{head}/{{{name}}}"
    return path
