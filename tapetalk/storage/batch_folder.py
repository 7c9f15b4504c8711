"""An append-only sink that writes each micro-batch exactly once."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tapetalk.storage.files import Folder

# The Avro container format is part of Spark SQL; only its short name needs the spark-avro package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


class BatchFolder:
    """Writes one subdirectory per batch, staged and then renamed so that streams never read a partial batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self._spark = spark
        self._schema = schema
        self._format = file_format
        self._folder = Folder(spark, path)

    def append(self, df: DataFrame, batch_id: str, **options: str) -> None:
        """Write a batch unless an earlier attempt already committed it."""
        batch_dir = f"batch-{batch_id}"
        staging_dir = f"staged-{uuid.uuid4().hex}"
        if self._folder.exists(batch_dir):
            return
        df.write.format(self._format).options(**options).save(
            self._folder / staging_dir
        )
        if not self._folder.publish(staging_dir, batch_dir):
            raise OSError(f"could not publish {self._folder / batch_dir}")

    def read(self) -> DataFrame:
        """Read all committed batches."""
        paths = [
            self._folder / name
            for name in self._folder.names()
            if name.startswith("batch-")
        ]
        return self._spark.read.format(self._format).schema(self._schema).load(paths)
