"""Folders on whatever storage Spark uses, through Hadoop's file API."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def find(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Paths that match a glob pattern, with their modification times in milliseconds."""
    place, store = _at(spark, pattern)
    return {found.getPath().toString(): found.getModificationTime() for found in store.globStatus(place) or ()}


def make_folder(spark: SparkSession, path: str) -> None:
    place, store = _at(spark, path)
    store.mkdirs(place)


def remove_folder(spark: SparkSession, path: str) -> bool:
    """Remove a folder with all it holds; false if it was gone already."""
    place, store = _at(spark, path)
    return store.delete(place, True)
