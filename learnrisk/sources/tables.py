"""Reading the learning tables with fixed schemas.

Every table is read with its explicit schema (no inference), so a column
that changes type fails at read time instead of producing wrong features.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from learnrisk.schema import LEARNING_TABLES, TABLE_SCHEMAS


class MissingTablesError(FileNotFoundError):
    """Raised before any computation when input tables are absent."""

    def __init__(self, missing: list[str], data_dir: str):
        self.missing = missing
        super().__init__(f"missing tables in {data_dir}: {', '.join(missing)}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table by name, with the schema of ``learnrisk.schema``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str,
                names: Iterable[str] = LEARNING_TABLES) -> dict[str, DataFrame]:
    """Read several tables; fail once, naming every table that is missing.

    Only file listing happens here; no Spark job runs, so a missing table
    is reported before any computation starts.
    """
    frames: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        try:
            frames[name] = read_table(spark, data_dir, name)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingTablesError(missing, data_dir)
    return frames


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
