"""Explicit table schemas. Schema inference is never used, so codes keep their leading zeros."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)
UNIT_COST_TYPE = DecimalType(18, 4)

AMOUNT_COLUMNS = ("stock_qty", "stock_cost_value", "stock_mrp_value")
TEXT_COLUMNS = (
    "report_month",
    "account_name",
    "store_code",
    "store_name",
    "pincode",
    "state",
    "city",
    "product_code",
    "product_name",
    "category",
    "manufacturer_name",
)
# The 15 columns that every chain's sheets are conformed to.
COMBINED_COLUMNS = (*TEXT_COLUMNS, *AMOUNT_COLUMNS, "unit_cost")
# Stock line columns read by the model; src_row is the row's position in its source.
LINE_COLUMNS = ("src_row", *TEXT_COLUMNS, *AMOUNT_COLUMNS)
# Export sort order, which also determines a code's "first" line. Labels sort lexicographically.
CANONICAL_ORDER = ("report_month", "account_name", "store_name", "src_row")
# A delivery is one chain's submission for one month, identified by the time it was received.
DELIVERY_KEY = ("account_name", "report_month", "received_at")

# Default column types shared by all tables. Columns not listed here are strings.
_COLUMN_TYPES: dict[str, DataType] = {
    **dict.fromkeys(AMOUNT_COLUMNS, AMOUNT_TYPE),
    **dict.fromkeys(
        ("src_row", "workbook_id", "load_id", "priority", "row_count", "distinct_skus"),
        LongType(),
    ),
    **dict.fromkeys(
        (
            "sheet_row",
            "month_number",
            "year_number",
            "month_year_sort",
            "month_position",
        ),
        IntegerType(),
    ),
    **dict.fromkeys(("loaded_at", "received_at"), TimestampNTZType()),
    **dict.fromkeys(("sheet_header", "cells"), ArrayType(StringType())),
    "unit_cost": UNIT_COST_TYPE,
    "total_stock_cost_value": TOTAL_TYPE,
    "month_date": DateType(),
    "file_bytes": BinaryType(),
}


def build_schema(*columns: str, **overrides: DataType) -> StructType:
    """Build a schema from column names, using each column's default type unless overridden."""
    types = _COLUMN_TYPES | overrides
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


_DELIVERY_METADATA_COLUMNS = ("src_row", "report_month", "received_at")

INPUT_SCHEMAS = {
    "stock_history": build_schema(*LINE_COLUMNS, "loaded_at"),
    "feed_a": build_schema(*_DELIVERY_METADATA_COLUMNS, "sheet_header", "cells"),
    "feed_b": build_schema(
        *_DELIVERY_METADATA_COLUMNS,
        "storeid",
        "storename",
        "pincode",
        "state",
        "city",
        "productid",
        "productname",
        "auditform",
        "manufacturername",
        "availableqty",
        "cost_value_e_tax",
        "mrp_value",
    ),
    "feed_c": build_schema(
        *_DELIVERY_METADATA_COLUMNS,
        "sheet_header",
        "brcode",
        "brname",
        "i_code",
        "i_name",
        "stkqty",
        "stkvalue",
        "category",
        "cat_class_name",
        "manufacturer_name",
        "mfg_gr_name",
    ),
    "workbooks": build_schema(
        "workbook_id", "file_name", "file_kind", "report_month", "file_bytes"
    ),
    "store_map": build_schema("src_row", "chain_name", "branch", "br_name", "pincode"),
    "store_fallback": build_schema(
        "src_row", "store_code", "pincode", "state", "district"
    ),
    "pincode_master": build_schema("src_row", "pin_code", "state", "district"),
    "category_map": build_schema("src_row", "category", "clean_therapy_area"),
    "sku_reference": build_schema(
        "src_row",
        "account_name",
        "product_code",
        "sku_no",
        "product_name",
        "manufacturer_name",
    ),
    "place_keywords": build_schema("priority", "keyword", "city", "state"),
}

# Aggregated amounts use a wider decimal than line-level amounts, and their ratio is not rounded.
AGGREGATED_TYPES = {
    **dict.fromkeys(AMOUNT_COLUMNS, TOTAL_TYPE),
    "unit_cost": DoubleType(),
}

# Star schema tables. The first column of each dimension is its key.
MODEL_SCHEMAS = {
    "fact_inventory": build_schema(
        "store_code",
        "product_code",
        "month_date",
        *AGGREGATED_TYPES,
        **AGGREGATED_TYPES,
    ),
    "fact_inventory_sku": build_schema(
        "report_month",
        "account_name",
        "store_code",
        "sku_no",
        "month_date",
        *AGGREGATED_TYPES,
        **AGGREGATED_TYPES,
    ),
    "quarantine_negative_stock": build_schema(*LINE_COLUMNS),
    "dim_date": build_schema(
        "report_month",
        "month_date",
        "month_name",
        "month_number",
        "year_number",
        "month_year",
        "month_year_sort",
        "month_position",
    ),
    "dim_store": build_schema(
        "store_code", "store_name", "account_name", "state", "city", "pincode"
    ),
    "dim_product": build_schema(
        "product_code",
        "product_name",
        "category",
        "manufacturer_name",
        "clean_therapy_area",
    ),
    "dim_product_sku": build_schema("sku_no", "product_name", "manufacturer_name"),
    "category_counts": build_schema(
        "category",
        "row_count",
        "distinct_skus",
        "total_stock_cost_value",
        "clean_therapy_area",
    ),
    "category_template": build_schema(
        "category",
        "row_count",
        "total_stock_cost_value",
        "clean_therapy_area",
        "status",
    ),
}
