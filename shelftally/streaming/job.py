"""Base class for streaming jobs, providing file sources, checkpointing and backfills."""

from abc import ABC, abstractmethod
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelftally.schemas import INPUT_SCHEMAS, build_schema
from shelftally.sources import files
from shelftally.sources.tables import read_table
from shelftally.workspace import run_concurrently


class StreamJob(ABC):
    """Streams Parquet files from ``<landing_dir>/<input>`` and updates the tables in ``out_dir``.

    Checkpoints are stored under the job's ``name``, so multiple jobs can share ``out_dir``.
    Spark replays the last micro-batch after a failure, so :meth:`apply` must be idempotent.
    There is no watermark: stock lines can arrive months late and must never be dropped.
    """

    name: str
    inputs: tuple[str, ...] = ("stock_history",)
    # The input columns to read; empty means all columns.
    columns: tuple[str, ...] = ()
    output_mode = "append"
    max_files_per_batch = 10_000

    def __init__(self, spark: SparkSession, landing_dir: str, out_dir: str):
        self.spark = spark
        self.landing_dir = landing_dir
        self.out_dir = out_dir
        self.progress_dir = f"{out_dir}/_progress/{self.name}"

    @abstractmethod
    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Build the output stream from one source stream per input."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from the output tables."""

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume from the checkpoint, with a trigger like ``processingTime="5 minutes"``."""
        self._require_own_progress()
        writer = self._stream.writeStream.outputMode(self.output_mode)
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .option("checkpointLocation", self.progress_dir)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def backfill(self, data_dir: str, num_chunks: int = 3) -> None:
        """Replay the input tables in ``data_dir`` through a new job, in arrival order.

        Each chunk is processed in a separate run that resumes from the previous run's checkpoint.
        """
        if any(
            files.list_names(self.spark, self._landing(name)) for name in self.inputs
        ):
            raise FileExistsError(
                f"{self.landing_dir} has files, which a backfill might repeat"
            )
        split_tasks = [
            partial(self._cut, data_dir, name, num_chunks) for name in self.inputs
        ]
        for chunk_dfs in zip(*run_concurrently(self.spark, *split_tasks)):
            write_tasks = [
                partial(
                    df.write.parquet,
                    self._landing(name),
                    "append",
                    compression=files.HIGH_COMPRESSION_CODEC,
                )
                for name, df in zip(self.inputs, chunk_dfs)
            ]
            run_concurrently(self.spark, *write_tasks)
            self.catch_up()

    @cached_property
    def _stream(self) -> DataFrame:
        return self.prepare(*map(self._source, self.inputs))

    def _require_own_progress(self) -> None:
        """Fail if the checkpoint was lost, as new batch IDs would collide with committed ones."""
        marker_path = f"{self.out_dir}/_streams/{self.name}"
        if files.exists(self.spark, marker_path) and not files.exists(
            self.spark, self.progress_dir
        ):
            raise FileNotFoundError(
                f"{self.progress_dir} is gone; begin in a new output folder"
            )
        files.make_folder(self.spark, self.progress_dir)
        files.create_marker(self.spark, marker_path)

    def _landing(self, name: str) -> str:
        return f"{self.landing_dir}/{name}"

    def _columns(self, name: str) -> list[str]:
        return list(self.columns or INPUT_SCHEMAS[name].names)

    def _source(self, name: str) -> DataFrame:
        files.make_folder(self.spark, self._landing(name))
        return (
            self.spark.readStream.schema(build_schema(*self._columns(name)))
            .option("maxFilesPerTrigger", self.max_files_per_batch)
            .parquet(self._landing(name))
        )

    def _cut(self, data_dir: str, name: str, count: int) -> list[DataFrame]:
        """Split an input table into ``count`` contiguous ``src_row`` ranges."""
        df = read_table(self.spark, data_dir, name)
        min_row, max_row = (
            bound or 0 for bound in df.agg(F.min("src_row"), F.max("src_row")).first()
        )
        boundaries = [
            min_row + (max_row - min_row + 1) * i // count for i in range(count + 1)
        ]
        return [
            df.filter(col("src_row").between(start, end - 1)).select(
                *self._columns(name)
            )
            for start, end in pairwise(boundaries)
        ]
