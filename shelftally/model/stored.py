"""Versioned model storage. Each build is a directory that is visible to readers once published.

Unchanged data need not be copied. A version's ``_contents.json`` manifest instead references the
earlier versions that contain those rows.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelftally.functions.months import in_months
from shelftally.model.month_labels import get_distinct_months
from shelftally.model.star import Months, StarModel, table_names
from shelftally.operators.stacking import create_empty_df, union_by_name
from shelftally.schemas import MODEL_SCHEMAS, build_schema
from shelftally.sources import files
from shelftally.workspace import run_concurrently

_PUBLISHED_MARKER = "_PUBLISHED"
_MANIFEST_FILE = "_contents.json"
_DIMENSION_BY_KEY = {
    "store_code": "dim_store",
    "product_code": "dim_product",
    "sku_no": "dim_product_sku",
}


@dataclass(frozen=True)
class Manifest:
    """References to the data that is stored outside a version's own tables.

    ``kept`` maps reused tables to the versions that contain them. If set, ``parts`` does the same
    for the fact and quarantine tables' partitions by month and chain, and ``stamps`` identifies the
    source files of each partition.
    """

    kept: dict[str, str] = field(default_factory=dict)
    parts: dict[str, str] | None = None
    stamps: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ModelVersion:
    """A version directory in ``model_dir``. Defaults to a new, timestamped name that sorts last."""

    spark: SparkSession
    model_dir: str
    name: str = field(
        default_factory=lambda: f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    )

    @property
    def folder(self) -> str:
        """The path of this version's directory."""
        return f"{self.model_dir}/{self.name}"

    @property
    def contents(self) -> Manifest:
        """This version's manifest, or an empty one if none was written."""
        manifest_json = files.read_text_file(
            self.spark, f"{self.folder}/{_MANIFEST_FILE}"
        )
        return Manifest(**json.loads(manifest_json or "{}"))

    def refer_to(self, manifest: Manifest) -> None:
        """Write the manifest of data reused from other versions."""
        files.write_text_file(
            self.spark, f"{self.folder}/{_MANIFEST_FILE}", json.dumps(asdict(manifest))
        )

    def write(self, tables: Mapping[str, DataFrame], is_grouped: bool = False) -> None:
        """Write tables concurrently, partitioned by month (fact tables) and ``part`` (if present).

        Set ``is_grouped`` to skip the shuffle when rows are already clustered by output partition.
        """

        def write_table(name: str, df: DataFrame) -> None:
            month_columns = ["month_date"] if name.startswith("fact_") else []
            partition_columns = (
                [*month_columns, "part"] if "part" in df.columns else month_columns
            )
            path = (
                f"{self.folder}/parts/{name}"
                if "part" in partition_columns
                else f"{self.folder}/{name}"
            )
            clustered = (
                df if is_grouped else files.repartition_for_write(df, partition_columns)
            )
            clustered.write.parquet(
                path,
                partitionBy=partition_columns,
                compression=files.HIGH_COMPRESSION_CODEC,
            )

        run_concurrently(
            self.spark, *(partial(write_table, *item) for item in tables.items())
        )

    def read_parts(self, name: str, schema: StructType) -> DataFrame:
        """Read a table's current partitions across versions, including the ``part`` column."""
        partitions_by_path = defaultdict(list)
        for partition, version in self.contents.parts.items():
            partitions_by_path[f"{self.model_dir}/{version}/parts/{name}"].append(
                partition
            )
        schema = StructType([*schema, *build_schema("part")])
        scan = partial(files.scan_parquet, self.spark, schema=schema)
        dfs = [
            scan(path).filter(col("part").isin(partitions_by_path[path]))
            for path in partitions_by_path
        ]
        return union_by_name(dfs or [create_empty_df(self.spark, schema)])

    def open(self) -> "StoredModel":
        """Load this version's model, whether or not it is published."""
        is_sku_model = files.exists(self.spark, f"{self.folder}/dim_product_sku")
        names = table_names("sku_no" if is_sku_model else "product_code")
        manifest = self.contents

        def read_table(name: str) -> DataFrame:
            if manifest.parts is not None and name in names[:2]:
                return self.read_parts(name, MODEL_SCHEMAS[name])
            path = f"{self.model_dir}/{manifest.kept.get(name, self.name)}/{name}"
            return files.scan_parquet(self.spark, path, MODEL_SCHEMAS[name])

        return StoredModel({name: read_table(name) for name in names}, self.folder)


class StoredModel(StarModel):
    """A model backed by persisted tables. Month filters prune the fact table's partitions."""

    def __init__(self, tables: Mapping[str, DataFrame], folder: str):
        self.product_key = "sku_no" if "dim_product_sku" in tables else "product_code"
        self.spark = tables["dim_store"].sparkSession
        self.folder = folder
        self._tables = tables

    @property
    def version(self) -> ModelVersion:
        """The version this model was loaded from."""
        return ModelVersion(self.spark, *self.folder.rsplit("/", 1))

    @cached_property
    def months(self) -> list[date]:
        return get_distinct_months(self.table("dim_date"))

    def fact(self, months: Months = None) -> DataFrame:
        df = self.table(self.table_names[0])
        return df if months is None else df.filter(in_months(months))

    def stock(self, columns: Sequence[str], months: Months = None) -> DataFrame:
        return self.fact(months).select(*columns)

    def dimension(self, key: str, attributes: Sequence[str]) -> DataFrame:
        return self._tables[_DIMENSION_BY_KEY[key]].select(key, *attributes)

    def prepare(self, columns: Collection[str]) -> None:
        """Do nothing, as stored tables are already cheap to reread."""

    def table(self, name: str) -> DataFrame:
        return self._tables[name].select(*MODEL_SCHEMAS[name].names)

    def revised(self, tables: Mapping[str, DataFrame]) -> Self:
        """Create an unpublished version replacing ``tables``. Others are referenced, not copied."""
        previous_manifest = self.version.contents
        version = ModelVersion(self.spark, self.version.model_dir)
        version.write(tables)
        unchanged_tables = [name for name in self.table_names if name not in tables]
        version_by_table = {
            name: previous_manifest.kept.get(name, self.version.name)
            for name in unchanged_tables
        }
        version.refer_to(replace(previous_manifest, kept=version_by_table))
        return version.open()

    def publish(self) -> None:
        """Atomically make all of this version's tables visible to :func:`load_published_model`."""
        files.create_marker(self.spark, f"{self.folder}/{_PUBLISHED_MARKER}")


def stage_model(model: StarModel, model_dir: str) -> StoredModel:
    """Write the model's tables as a new, unpublished version. Earlier versions are unchanged."""
    version = ModelVersion(model.spark, model_dir)

    def write_tables(names: Sequence[str]) -> None:
        version.write(
            {name: model.table(name) for name in names}, model.is_grouped_by_month
        )

    def write_dimensions() -> None:
        model.prepare_tables()
        write_tables(model.table_names[2:])

    run_concurrently(
        model.spark, write_dimensions, partial(write_tables, model.table_names[:2])
    )
    return version.open()


def get_published_version(spark: SparkSession, model_dir: str) -> ModelVersion | None:
    """Return the latest version published after passing validation, or ``None``."""
    for name in reversed(files.list_names(spark, model_dir)):
        if files.exists(spark, f"{model_dir}/{name}/{_PUBLISHED_MARKER}"):
            return ModelVersion(spark, model_dir, name)
    return None


def load_published_model(spark: SparkSession, model_dir: str) -> StoredModel:
    """Load the latest published model, or raise ``FileNotFoundError`` if there is none."""
    version = get_published_version(spark, model_dir)
    if version is None:
        raise FileNotFoundError(f"No published model in {model_dir}")
    return version.open()
