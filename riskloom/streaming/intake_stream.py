"""Quality of the application feed per day, checked delivery by delivery.

A delivery adds one short row per application to the sink: which checks it passed
and how often it was delivered.  Then only the days it touched are counted again
(:mod:`riskloom.streaming.totals`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from riskloom.operators import applications
from riskloom.streaming import totals

LOG_SCHEMA = "day date, check_name string, records_checked bigint, records_passed bigint, pass_rate double, status string"


def start(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Check what the feed holds beyond the last run, then stop."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = applications.intake_flags(batch)
        totals.add_trigger(checked, output, batch_id, "day", "application_id", applications.intake_checks)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def read_log(spark: SparkSession, output: str) -> DataFrame:
    """A row per day and check."""
    return totals.read_totals(spark, output, LOG_SCHEMA, ["day", "check_name"])
