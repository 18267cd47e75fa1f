"""A plain Parquet table with Hive-style directory partitioning."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, md5, when
from pyspark.sql.types import StructType

from shelftally.operators.stacking import create_empty_df
from shelftally.schemas import build_schema
from shelftally.sources import files

MONTH_AND_ACCOUNT = ("report_month", "account_name")


def _folder_name(key: str) -> Column:
    """Return the value of ``key`` if it is path-safe, otherwise its MD5 hash prefixed with ``~``."""
    value = col(key).cast("string")
    is_path_safe = value.rlike(r"\A[A-Za-z0-9][\w -]{0,63}(?<! )\z")
    return when(is_path_safe, value).otherwise(concat_ws("", lit("~"), md5(value)))


def partition_name(keys: Sequence[str]) -> Column:
    """Return a row's slash-separated partition name, such as ``May 2026/CHAIN_A``."""
    return concat_ws("/", *map(_folder_name, keys))


def get_partition_names(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the partition names in ``df``. Collects one per partition, like a table listing."""
    partitions_df = df.select(*keys).distinct().select(partition_name(keys))
    return [name for (name,) in partitions_df.collect()]


def count_rows_by_partition(df: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """Return the row counts of ``df``, keyed by partition name."""
    return dict(
        df.groupBy(*keys).count().select(partition_name(keys), "count").collect()
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by ``keys``.

    Key values come from external data and may be empty, very long or invalid in a path. They are
    therefore stored as regular columns, with derived ``<key>_folder`` columns for partitioning.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = MONTH_AND_ACCOUNT

    def read(
        self, partitions: Collection[str] | None = None, **partition_filters: str
    ) -> DataFrame:
        """Read the table, or only ``partitions``. The result is empty before the first write.

        The names may be prefixes, all of the same depth, which match every nested partition.
        Use ``partition_filters`` to filter on individual keys instead.
        """
        schema = StructType([*self.schema, *build_schema(*self._folder_columns)])
        df = files.read_parquet(self.spark, self.path, schema)
        if partitions is not None:
            prefix_columns = self._folder_columns[
                : 1 + next(iter(partitions), "").count("/")
            ]
            df = df.filter(concat_ws("/", *prefix_columns).isin(list(partitions)))
        for key, value in partition_filters.items():
            df = df.filter(col(f"{key}_folder") == value)
        return df.drop(*self._folder_columns)

    def stamps(self) -> dict[str, str]:
        """Return a hash of each partition's file names, which changes on every write to it."""
        file_names = defaultdict(list)
        for path in sorted(self.read().inputFiles()):
            *folders, name = unquote(path).split("/")[-len(self.keys) - 1 :]
            file_names["/".join(folder.partition("=")[2] for folder in folders)].append(
                name
            )
        return {
            partition: sha256("/".join(names).encode()).hexdigest()
            for partition, names in file_names.items()
        }

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(df, "static")

    def replace_partitions(
        self,
        df: DataFrame,
        target_partitions: Collection[str] = (),
        is_grouped: bool = False,
    ) -> None:
        """Dynamically overwrite the partitions in ``df``, committing once all are written.

        Any of the ``target_partitions`` with no rows in ``df`` is truncated.
        Set ``is_grouped`` to skip the shuffle when ``df`` is already clustered by partition.
        """
        previous_hashes = self.stamps() if target_partitions else {}
        self._write(df, "dynamic", is_grouped)
        unchanged = (
            dict(previous_hashes.items() & self.stamps().items())
            if previous_hashes
            else {}
        )
        for name in unchanged.keys() & target_partitions:
            partition_dir = "/".join(
                map("=".join, zip(self._folder_columns, name.split("/")))
            )
            create_empty_df(self.spark, self.schema).write.parquet(
                f"{self.path}/{partition_dir}", "overwrite"
            )

    @property
    def _folder_columns(self) -> list[str]:
        return [f"{key}_folder" for key in self.keys]

    def _write(
        self, df: DataFrame, overwrite_mode: str, is_grouped: bool = False
    ) -> None:
        partition_columns = dict(
            zip(self._folder_columns, map(_folder_name, self.keys))
        )
        output_df = df.select(*self.schema.names).withColumns(partition_columns)
        writer = (
            output_df
            if is_grouped
            else files.repartition_for_write(output_df, partition_columns)
        ).write
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path, mode="overwrite", partitionBy=self._folder_columns
        )
