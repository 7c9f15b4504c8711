"""Replicate the processor's writes to a serving database for dashboard queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapetalk.operators.delivery import WRITE_ORDER


@dataclass(frozen=True)
class MirrorSink:
    """A sink for any Spark data source that upserts by key in append mode, such as the Cassandra connector.

    In ``options``, ``{table}`` expands to the stored table's name and ``{topic}`` to its topic. Retried
    batches are resent. The database resolves conflicting writes across batches.
    """

    source: str
    options: dict[str, str]

    def write(self, df: DataFrame, table: str, topic: str) -> None:
        """Append one batch, matching columns by name and dropping the write-ordering columns."""
        options = {
            name: value.format(table=table, topic=topic)
            for name, value in self.options.items()
        }
        df.drop(*WRITE_ORDER).write.format(self.source).options(**options).mode(
            "append"
        ).save()
