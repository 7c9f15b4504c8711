"""Jobs that process batches in delivery order and split large backlogs into bounded partitions."""

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.operators.delivery import DELIVERY_ORDER
from tapetalk.operators.distribution import estimate_size_bytes
from tapetalk.operators.ordered import with_slices
from tapetalk.sources.tables import get_max_batch_bytes
from tapetalk.storage.files import Folder
from tapetalk.streaming.job import StreamJob
from tapetalk.workspace import new_scratch_path

STAGING_POINTER_FILE = "staged/folder.txt"
# Each partition combines several sampled slices to reduce size skew.
SLICES_PER_PART = 16
# A row group is read by a single task, so small row groups let all cores read a partition in parallel.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 2 << 20}


class OrderedJob(StreamJob):
    """Consumes a stream that delivers all pending files at once, since file order does not reflect time order.

    Input that exceeds the batch size is first range-partitioned by ``order`` into roughly batch-sized partitions.
    Each partition is written as its own batch and then marked complete, so a restart resumes at the next one.
    """

    order: tuple[str, ...] = DELIVERY_ORDER

    def step(self) -> Column | None:
        """Return an optional integer column that is non-decreasing in ``order``. No batch spans two of its values."""
        return None

    def write_input(self, df: DataFrame, batch_id: str, progress: str) -> None:
        spark = df.sparkSession
        # Persist the partitioning, because partition names must stay stable on a retry with different settings.
        state_dir = Folder(spark, f"{progress}/parts/{batch_id}")
        staging_path = state_dir.first_text(
            STAGING_POINTER_FILE,
            "" if state_dir.exists(STAGING_POINTER_FILE) else self._stage(df),
        )
        if not staging_path:
            self.write_batch(df, batch_id)
            return
        staging_dir = Folder(spark, staging_path)
        staging_dir.require()
        partitions = (name for name in staging_dir.names() if name.startswith("part="))
        for index, partition in enumerate(
            sorted(partitions, key=lambda name: [*map(int, re.findall(r"-?\d+", name))])
        ):
            if not state_dir.exists(f"done-{index}"):
                self.write_batch(
                    spark.read.schema(df.schema).parquet(staging_dir / partition),
                    f"{batch_id}-{index:06d}",
                )
                state_dir.first_text(f"done-{index}/part.txt", partition)

    def _stage(self, df: DataFrame) -> str:
        """Stage ``df`` in partitions and return the path, or an empty string if it fits in one batch.

        A single input file is never split by size.
        """
        num_batches = math.ceil(
            estimate_size_bytes(df) / get_max_batch_bytes(df.sparkSession)
        )
        partitioned_df = (
            self._by_step(df)
            if num_batches <= 1
            else self._by_step_and_size(df, num_batches)
        )
        if partitioned_df is None:
            return ""
        staging_path = new_scratch_path(df.sparkSession, "backlog")
        partitioned_df.write.options(**SMALL_ROW_GROUP_OPTIONS).partitionBy(
            "part"
        ).parquet(staging_path)
        return staging_path

    def _by_step(self, df: DataFrame) -> DataFrame | None:
        """Add a ``part`` column to input of at most one batch, or return None if no split is needed.

        Few tasks read an input this small, so each can write its own files without a shuffle.
        """
        if (step := self.step()) is None:
            return None
        steps_df = df.select(step.alias("step")).dropna()
        if (first_row := steps_df.first()) is None or steps_df.filter(
            F.col("step") != first_row.step
        ).isEmpty():
            return None
        return df.withColumn("part", F.concat_ws("_", step, F.lit(0)))

    def _by_step_and_size(self, df: DataFrame, num_batches: int) -> DataFrame | None:
        """Add a ``part`` column to a multi-batch backlog, or return None if no split is needed.

        The result is rebalanced by ``part`` to limit the number of files per partition.
        """
        step = F.lit(0) if self.step() is None else self.step()
        counts_df = (
            df.select(F.input_file_name().alias("file"), step.alias("step"))
            .groupBy("file", "step")
            .count()
        )
        num_rows, num_files, num_steps = counts_df.selectExpr(
            "sum(count)", "count(DISTINCT file)", "count(DISTINCT step)"
        ).first()
        if max(num_partitions := min(num_batches, num_files), num_steps) <= 1:
            return None
        slice_rows = (
            max(num_rows // (num_partitions * SLICES_PER_PART), 1)
            if num_partitions > 1
            else num_rows
        )
        partition_col = F.concat_ws(
            "_", step, F.floor(F.col("slice") / SLICES_PER_PART)
        )
        partitioned_df = with_slices(df, self.order, slice_rows=slice_rows).select(
            *df.columns, partition_col.alias("part")
        )
        return partitioned_df.hint("rebalance", "part")
