"""Import and export the model as a directory of CSV files for exchange with reporting tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelftally.errors import DuplicateKeyError
from shelftally.functions.amounts import sum_amount
from shelftally.measures.aggregates import aggregate
from shelftally.model.month_labels import with_date_attributes
from shelftally.model.star import DerivedModel
from shelftally.model.stored import StoredModel, ModelVersion
from shelftally.operators.lookups import null_safe_join
from shelftally.operators.stacking import (
    align_to_schema,
    create_empty_df,
    union_by_name,
)
from shelftally.quality.reconcile import OK, reconcile, require_reconciled
from shelftally.quality.relationships import (
    DUPLICATE,
    ORPHAN,
    RELATIONSHIPS,
    profile_key_usage,
    validate_dimension_keys,
)
from shelftally.schemas import MODEL_SCHEMAS
from shelftally.sources import files
from shelftally.sources.csv_files import read_csv_by_header, write_csv
from shelftally.sources.tables import read_lines
from shelftally.workspace import materialize, new_scratch_path, run_concurrently, stage

_FACT_TABLE = "fact_inventory"
# Required header columns for each model file.
_REQUIRED_COLUMNS_BY_FILE = {
    _FACT_TABLE: (
        "store_code",
        "product_code",
        "month_date",
        "stock_qty",
        "stock_cost_value",
    ),
    "dim_date": ("month_date",),
    "dim_store": ("store_code",),
    "dim_product": ("product_code",),
    "category_template": ("category", "clean_therapy_area"),
    "quarantine_negative_stock": ("stock_cost_value",),
}
# Optional files, mapped to the alternative file names used by other tools.
_OPTIONAL_FILES = {
    "category_template": "category_mapping_template",
    "quarantine_negative_stock": "quarantined_negative_qty",
}


def write_model_folder(model: DerivedModel, model_dir: str) -> None:
    """Write the fact, dimension, category template and quarantine tables as separate CSV exports."""

    def export_table(name: str) -> None:
        write_csv(model.table(name), f"{model_dir}/{name}.csv")

    run_concurrently(
        model.spark,
        *(partial(export_table, name) for name in _REQUIRED_COLUMNS_BY_FILE),
    )


def read_model_files(
    spark: SparkSession, folder: str, keep_empty_text: bool = False
) -> dict[str, DataFrame]:
    """Read each model file, mapping columns to its schema by header. Names are case-insensitive."""
    file_names = {
        name.lower().removesuffix(".csv"): name
        for name in files.list_names(spark, folder)
    }

    def read_model_table(table: str) -> DataFrame:
        schema = MODEL_SCHEMAS[table]
        name = file_names.get(table) or file_names.get(_OPTIONAL_FILES.get(table))
        if name:
            path = f"{folder}/{name}"
            return read_csv_by_header(
                spark, path, schema, _REQUIRED_COLUMNS_BY_FILE[table], keep_empty_text
            )
        if table not in _OPTIONAL_FILES:
            raise FileNotFoundError(f"{folder} has no {table}.csv")
        return create_empty_df(spark, schema)

    return dict(
        zip(
            _REQUIRED_COLUMNS_BY_FILE,
            run_concurrently(
                spark,
                *(
                    partial(read_model_table, table)
                    for table in _REQUIRED_COLUMNS_BY_FILE
                ),
            ),
        )
    )


def read_model_folder(spark: SparkSession, model_dir: str) -> StoredModel:
    """Read a CSV directory as a model. Raises unless every relationship is many-to-one."""
    model = StoredModel(
        read_model_files(spark, model_dir, keep_empty_text=True), model_dir
    )
    validate_dimension_keys(model)
    return model


def import_model_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Import a model exported as CSV by another tool and return its key usage profile.

    The model is published under ``<out_dir>/model`` unless a dimension has duplicate keys, which
    raises in ``strict`` mode. Orphan fact keys get a placeholder dimension row, so their stock is
    still included in every total. Empty strings are converted to null.
    """
    tables = read_model_files(spark, data_dir)
    fact_df = tables.pop(_FACT_TABLE)
    schema = MODEL_SCHEMAS[_FACT_TABLE]
    dimension_keys_df = profile_key_usage(
        tables | {_FACT_TABLE: create_empty_df(spark, schema)}
    )
    if duplicate_keys := dimension_keys_df.filter(col("status") == DUPLICATE).take(3):
        if strict:
            raise DuplicateKeyError(
                f"Not stored. Keys repeat: {[row[:2] for row in duplicate_keys]}"
            )
        return materialize(
            profile_key_usage(tables | {_FACT_TABLE: stage(fact_df, "imported")})
        )

    version = ModelVersion(
        spark, f"{out_dir or new_scratch_path(spark, 'imported')}/model"
    )
    version.write({_FACT_TABLE: fact_df})
    stored_fact_df = files.scan_parquet(
        spark, f"{version.folder}/{_FACT_TABLE}", schema
    )
    cost = sum_amount("stock_cost_value").alias("cost")
    key_usage_df = materialize(
        profile_key_usage(tables | {_FACT_TABLE: stored_fact_df}, cost)
    )
    for relationship, (table, key) in RELATIONSHIPS.items():
        orphans_df = key_usage_df.filter(
            (col("relationship") == relationship) & (col("status") == ORPHAN)
        )
        placeholders_df = align_to_schema(
            orphans_df.withColumnRenamed("key_value", key), MODEL_SCHEMAS[table]
        )
        tables[table] = union_by_name([tables[table], placeholders_df])
    tables["dim_date"] = with_date_attributes(tables["dim_date"])
    tables["category_counts"] = _profile_categories_from_fact(
        key_usage_df, tables["dim_product"]
    )
    version.write(tables)
    version.open().publish()
    return key_usage_df.drop("cost")


def _profile_categories_from_fact(
    key_usage_df: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build the category profile from the fact table alone, since the source rows are unavailable."""
    used_keys_df = key_usage_df.filter(
        (col("relationship") == "product") & (col("fact_rows") > 0)
    )
    product_usage_df = used_keys_df.withColumnRenamed("key_value", "product_code")
    products_df = null_safe_join(product_usage_df, dim_product, ["product_code"])
    return products_df.groupBy("category", "clean_therapy_area").agg(
        F.sum("fact_rows").alias("row_count"),
        count("*").alias("distinct_skus"),
        sum_amount("cost").alias("total_stock_cost_value"),
    )


def export_model_folder(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    source: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export the model as a CSV directory, then read it back to validate the export."""
    model_dir = model_dir or new_scratch_path(spark, "model-folder")
    write_model_folder(DerivedModel.read(spark, data_dir, source), model_dir)
    return load_model_folder(spark, data_dir, model_dir, source, strict)


def load_model_folder(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    source: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Aggregate a model directory by month, chain and therapy area, and reconcile its cost.

    ``verdict`` is PASS if the loaded fact and quarantine costs sum to the cost of the source stock
    rows. Otherwise it is FAIL, which raises in ``strict`` mode. If ``model_dir`` is omitted, the
    model is first exported from ``data_dir``.
    """
    if model_dir is None:
        return export_model_folder(spark, data_dir, source=source, strict=strict)
    model = read_model_folder(spark, model_dir)
    measures = ["fact_rows", "total_qty", "total_cost", "total_mrp"]
    group_cols = ["month_date", "account_name", "clean_therapy_area"]
    totals_df = materialize(aggregate(model, measures, group_cols))
    reconciliation_df = reconcile(
        read_lines(spark, data_dir, source),
        totals_df.withColumnRenamed("total_cost", "stock_cost_value"),
        model.table("quarantine_negative_stock"),
    )
    if strict:
        reconciliation_df = require_reconciled(reconciliation_df)
    status_df = reconciliation_df.select(
        when(col("status") == OK, "PASS").otherwise("FAIL")
    )
    return totals_df.withColumn("verdict", status_df.scalar())
