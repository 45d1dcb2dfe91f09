"""Input and output locations for the named queries."""

from pyspark.sql import SparkSession

from helixrisk.sources.tables import Inputs
from helixrisk.staging import new_staging_path


def create_run(spark: SparkSession, data_dir: str) -> tuple[Inputs, str]:
    """Return the input tables in ``data_dir`` and an empty output folder."""
    return Inputs(spark, data_dir), new_staging_path(spark, "run")
