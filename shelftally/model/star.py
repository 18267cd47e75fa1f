"""The star schema used by measures and reports, derived on demand from stock lines."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from datetime import date
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelftally.model.categories import (
    merge_template,
    profile_categories,
    with_therapy_area,
)
from shelftally.model.dimensions import (
    PRODUCT_ATTRIBUTES,
    STORE_ATTRIBUTES,
    get_first_line_candidates,
    build_product_dimension,
    build_store_dimension,
    summarise_products_at_scale,
    summarise_stores,
)
from shelftally.model.lines import (
    FACT_GRAIN,
    filter_clean_rows,
    aggregate_lines,
    filter_quarantined_rows,
)
from shelftally.model.month_labels import MonthLabels, with_month
from shelftally.model.skus import (
    CHAIN_PRODUCT_KEY,
    SKU_ATTRIBUTES,
    UNKNOWN_SKU,
    assign_sku,
    build_sku_dimension,
    build_sku_lookup,
)
from shelftally.model.summaries import Summaries
from shelftally.operators.lookups import Lookup
from shelftally.operators.stacking import union_by_name
from shelftally.schemas import AMOUNT_COLUMNS, MODEL_SCHEMAS
from shelftally.sources.files import is_large
from shelftally.sources.tables import read_category_map, read_lines, read_table
from shelftally.workspace import materialize, run_concurrently

Months = Collection[date] | None


class StarModel(ABC):
    """A fact table with many-to-one date, store and product dimensions, plus a quarantine table.

    Dimensions filter the fact table, never each other. The quarantine table has no relationships.
    """

    spark: SparkSession
    product_key = "product_code"

    @property
    def attributes(self) -> dict[str, tuple[str, ...]]:
        """The attribute columns of the store and product dimensions, by key column."""
        product_columns = (
            SKU_ATTRIBUTES if self.product_key == "sku_no" else PRODUCT_ATTRIBUTES
        )
        return {"store_code": STORE_ATTRIBUTES, self.product_key: product_columns}

    @property
    def is_grouped_by_month(self) -> bool:
        """Whether the fact table is clustered by month in partitions of bounded size."""
        return False

    @property
    @abstractmethod
    def months(self) -> list[date]:
        """The months that have stock, sorted."""

    @abstractmethod
    def fact(self, months: Months = None) -> DataFrame:
        """Return fact rows for ``months``, or by default all rows, including null months."""

    @abstractmethod
    def stock(self, columns: Sequence[str], months: Months = None) -> DataFrame:
        """Return the requested keys and amounts, at any grain that sums to the fact table."""

    @abstractmethod
    def dimension(self, key: str, attributes: Sequence[str]) -> DataFrame:
        """Return one row per value of ``key``, with the requested ``attributes``."""

    @abstractmethod
    def prepare(self, columns: Collection[str]) -> None:
        """Hint which dimension columns and amounts a query needs. Only affects performance."""

    def prepare_tables(self) -> None:
        """Hint that all dimensions will be read in full. Only affects performance."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return an output table by name."""

    @property
    def table_names(self) -> tuple[str, ...]:
        """The output table names, with the fact table first."""
        return table_names(self.product_key)


def table_names(product_key: str) -> tuple[str, ...]:
    """Return the table names of a model keyed by product code or SKU, with the fact table first."""
    shared_tables = ("quarantine_negative_stock", "dim_date", "dim_store")
    if product_key == "sku_no":
        return ("fact_inventory_sku", *shared_tables, "dim_product_sku")
    return ("fact_inventory", *shared_tables, "dim_product", "category_counts")


class DerivedModel(StarModel):
    """A model derived from stock lines. A query computes only the tables and columns it uses.

    If ``summaries`` is provided, only the fact and quarantine tables scan the lines.
    """

    def __init__(
        self,
        lines: DataFrame,
        category_map: DataFrame | None = None,
        summaries: Summaries | None = None,
    ):
        self.spark = lines.sparkSession
        self.lines = lines
        self.clean = filter_clean_rows(lines)
        self.summaries = summaries
        self._category_map = category_map
        self._prepared: dict[str, DataFrame] = {}

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, source: str | None = None
    ) -> Self:
        """Create a model from the stock history in ``data_dir`` or combined table at ``source``."""
        return cls(
            read_lines(spark, data_dir, source), read_category_map(spark, data_dir)
        )

    @cached_property
    def labels(self) -> MonthLabels:
        """The month labels of the clean lines."""
        return MonthLabels(self._smallest_source(["report_month"]))

    @property
    def months(self) -> list[date]:
        return self.labels.months

    @property
    def is_grouped_by_month(self) -> bool:
        """True for large inputs, which are range-partitioned by the fact grain, month first."""
        return is_large(self.clean)

    def fact(self, months: Months = None) -> DataFrame:
        return self._dated(aggregate_lines(self.clean), months)

    def stock(self, columns: Sequence[str], months: Months = None) -> DataFrame:
        """Return ``columns``, which may include line attributes like the source ``account_name``.

        Sums and distinct counts are the same before aggregation, so this avoids a full shuffle.
        """
        df = self._smallest_source({*columns} - {"month_date"})
        if months is not None or "month_date" in columns:
            df = self._dated(df, months)
        return df.select(*columns)

    def dimension(self, key: str, attributes: Sequence[str]) -> DataFrame:
        if key == "store_code":
            return build_store_dimension(
                self._smallest_source([key, *attributes]), attributes
            )
        if self._is_prepared(key, attributes):
            return self._prepared[key].select(key, *attributes)
        return self._products(attributes)

    def prepare(self, columns: Collection[str]) -> None:
        """Materialize the product columns and a summary by store and month concurrently.

        The summary provides the months and the store dimension. If the query uses no product
        columns, it also includes the amounts, which avoids rescanning the lines.
        """
        store_columns = [
            name for name in ("store_code", *STORE_ATTRIBUTES) if name in columns
        ]
        product_columns = [
            name for name in self.attributes[self.product_key] if name in columns
        ]
        needs_products = product_columns or self.product_key in columns
        amount_columns = [
            name for name in AMOUNT_COLUMNS if name in columns and not needs_products
        ]
        needs_summary = amount_columns or {*store_columns} - {"store_code"}

        jobs = {}
        if needs_summary and not self._is_prepared(
            "store_code", [*store_columns, *amount_columns]
        ):
            summary = summarise_stores(self.clean, store_columns, amount_columns)
            jobs["store_code"] = lambda: materialize(summary)
        if product_columns and not self._is_prepared(self.product_key, product_columns):
            jobs[self.product_key] = lambda: materialize(
                self._products(product_columns)
            )
        self._prepared |= zip(jobs, run_concurrently(self.spark, *jobs.values()))

    def prepare_tables(self) -> None:
        """Materialize the store and product summaries concurrently."""
        if self.summaries is None:
            jobs = [
                partial(materialize, summary) for summary in Summaries.of(self.lines)
            ]
            if is_large(self.clean):
                jobs[-1] = lambda: materialize(summarise_products_at_scale(self.clean))
            self.summaries = Summaries(*run_concurrently(self.spark, *jobs))

    def table(self, name: str) -> DataFrame:
        builders = {
            self.table_names[0]: self.fact,
            "quarantine_negative_stock": lambda: filter_quarantined_rows(self.lines),
            "dim_date": lambda: self.labels.dimension(),
            "category_counts": lambda: with_therapy_area(
                profile_categories(self._product_source), self._category_map
            ),
            "category_template": lambda: merge_template(
                profile_categories(self._product_source), self._category_map
            ),
        }
        columns = MODEL_SCHEMAS[name].names
        if name in builders:
            return builders[name]().select(*columns)
        return self.dimension(columns[0], columns[1:])

    def _is_prepared(self, key: str, columns: Collection[str]) -> bool:
        return key in self._prepared and {*columns} <= {*self._prepared[key].columns}

    def _dated(self, df: DataFrame, months: Months) -> DataFrame:
        return with_month(df) if months is None else self.labels.dated(df, months)

    def _smallest_source(self, columns: Collection[str]) -> DataFrame:
        if self.summaries and {*columns} <= {*self.summaries.stores.columns}:
            return filter_clean_rows(self.summaries.stores)
        has_summary = self._is_prepared("store_code", columns)
        return self._prepared["store_code"] if has_summary else self.clean

    @property
    def _product_source(self) -> DataFrame:
        return self.summaries.products if self.summaries else self.clean

    @cached_property
    def _leading_lines(self) -> DataFrame:
        """Each product's first-line candidates. Large inputs are prefiltered to reduce sorting."""
        if not is_large(self.clean):
            return self.clean
        return get_first_line_candidates(self.clean, ["product_code"])[0]

    def _products(self, attributes: Sequence[str]) -> DataFrame:
        use_candidates = attributes and not self.summaries
        source = self._leading_lines if use_candidates else self._product_source
        return build_product_dimension(source, self._category_map, attributes)


class DerivedSkuModel(DerivedModel):
    """A derived model keyed by SKU, so each product has one dimension row across all chains.

    An existing ``sku_no`` column is preserved. SKUs missing from the reference get null attributes.
    """

    product_key = "sku_no"

    def __init__(self, lines: DataFrame, sku_reference: DataFrame):
        super().__init__(lines)
        self._sku_reference = sku_reference

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, source: str | None = None
    ) -> Self:
        """Create a SKU model from an input directory."""
        lines = read_lines(spark, data_dir, source)
        return cls(lines, read_table(spark, data_dir, "sku_reference"))

    def fact(self, months: Months = None) -> DataFrame:
        grain = [*FACT_GRAIN[:-1], "sku_no"]
        aggregated = aggregate_lines(
            self.stock([*grain, *AMOUNT_COLUMNS], months), grain, self.clean
        )
        return self._dated(aggregated, months).select(
            *MODEL_SCHEMAS["fact_inventory_sku"].names
        )

    def stock(self, columns: Sequence[str], months: Months = None) -> DataFrame:
        if "sku_no" not in columns:
            return super().stock(columns, months)
        if self._carries_skus:
            return super().stock(columns, months).fillna({"sku_no": UNKNOWN_SKU})
        source_columns = [
            name
            for name in dict.fromkeys([*columns, *CHAIN_PRODUCT_KEY])
            if name != "sku_no"
        ]
        return assign_sku(
            super().stock(source_columns, months), self.listed_skus
        ).select(*columns)

    def prepare_tables(self) -> None:
        """Materialize only the store summary, as product attributes come from the SKU reference."""
        summaries = Summaries.of(self.lines)
        self.summaries = summaries._replace(stores=materialize(summaries.stores))

    @cached_property
    def listed_skus(self) -> Lookup:
        """The lookup from chain and product code to SKU, built from the SKU reference."""
        return Lookup.measure(build_sku_lookup(self._sku_reference), CHAIN_PRODUCT_KEY)

    @property
    def _carries_skus(self) -> bool:
        return "sku_no" in self.lines.columns

    def _products(self, attributes: Sequence[str]) -> DataFrame:
        sku_dimension = build_sku_dimension(self._sku_reference)
        if self._carries_skus:
            unmatched_skus = (
                self.stock(["sku_no"])
                .distinct()
                .join(sku_dimension, "sku_no", "left_anti")
            )
            sku_dimension = union_by_name([sku_dimension, unmatched_skus])
        return sku_dimension.select("sku_no", *attributes)
