"""Event history table: one row of five typed columns per accepted event, including duplicates."""

from pyspark.sql import DataFrame, SparkSession

from adtrail import schemas
from adtrail.operators.messages import to_history_rows
from adtrail.sources.plain_tables import PlainTable
from adtrail.sources.tables import Batch


class History(PlainTable):
    """Events stored in arrival order, which is close enough to event time for time filters to skip most files."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.HISTORY_SCHEMA)

    def append_events(self, events: DataFrame, *batches: Batch) -> None:
        """Append a row for each parsed or typed event."""
        self.append(to_history_rows(events), *batches)


def query_history(spark: SparkSession, path: str, sql: str) -> DataFrame:
    """Run a SQL query where ``history`` reads the Parquet files at ``path`` directly, as an external tool would."""
    return spark.sql(
        f"WITH history AS (SELECT * FROM parquet.`{path.replace('`', '``')}`) ({sql}\n)"
    )
