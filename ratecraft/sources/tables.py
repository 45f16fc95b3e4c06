"""Readers for the rating tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``. Readers
select only the columns a job needs, so the scan reads no other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.schema import ITEM, RATING, TS, USER


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder (a dataset of part files) on its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_movie_ratings(spark: SparkSession, data_dir: str, with_ts: bool = False) -> DataFrame:
    """The typed ratings table: ``userId, movieId, rating`` (and ``ts`` when asked)."""
    cols = [USER, ITEM, RATING, TS] if with_ts else [USER, ITEM, RATING]
    return read_table(spark, data_dir, "movie_ratings", cols)


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings text file as a table of lines: ``value``."""
    return read_table(spark, data_dir, "rating_lines", ["value"])


def read_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating event stream stored as a table."""
    return read_table(spark, data_dir, "rating_events")


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of uploaded rating files: ``upload_id, uploaded_at, line_no, value``."""
    return read_table(spark, data_dir, "upload_lines", ["upload_id", "uploaded_at", "line_no", "value"])
