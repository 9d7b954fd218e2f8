"""Score a stream of applications and write the credit decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.core import CoreModel
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming.runtime import checkpointed_writer


def start_decision_stream(
    applications: DataFrame,
    model_folder: str,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that scores applications with a saved core model and appends the decisions.

    The query is stateless and has no shuffle. The file sink's metadata log provides exactly-once
    output, including across restarts.
    """
    model = CoreModel.load(applications.sparkSession, model_folder)
    writer = checkpointed_writer(
        model.decide(applications), folder, trigger_interval
    ).format("parquet")
    return writer.start(table_path(folder, "decisions"))


def read_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the decisions written so far."""
    return read_table(spark, folder, "decisions")
