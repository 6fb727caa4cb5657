"""Study and store factories shared by the built-in reports."""

from typing import Any

from pyspark.sql import SparkSession

from armwise.plans.study import Study
from armwise.scratch import new_scratch_folder
from armwise.settings import CLASSIC, CORRECTED
from armwise.sources.store import Store
from armwise.sources.tables import ParquetTables


def create_classic_study(spark: SparkSession, data_dir: str, **options: Any) -> Study:
    """Create a study of the tables in ``data_dir`` using the classic rules."""
    return Study(ParquetTables(spark, data_dir), CLASSIC, **options)


def corrected(spark: SparkSession, data_dir: str, **options: Any) -> Study:
    """Create a study of the tables in ``data_dir`` using the corrected rules."""
    return Study(ParquetTables(spark, data_dir), CORRECTED, **options)


def open_store(spark: SparkSession, output: str | None) -> Store:
    """Open the store at ``output``, defaulting to a new one in the shared scratch directory."""
    return Store(spark, output or new_scratch_folder(spark, "store"))
