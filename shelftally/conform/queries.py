"""Queries that conform feeds and resolve store geography from an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, struct

from shelftally.conform.feeds import Feed
from shelftally.conform.geography import STORE_KEYS, prepare_store_map
from shelftally.conform.keywords import geocode_by_keyword
from shelftally.operators.lookups import deduplicate_lookup
from shelftally.operators.ordering import top_n_rows, number_rows_by_run, range_sort
from shelftally.schemas import CANONICAL_ORDER, LINE_COLUMNS
from shelftally.sources.csv_files import write_csv
from shelftally.sources.layouts import CHAIN_C, STORE_MAP_LAYOUT, UNASSIGNED
from shelftally.sources.tables import read_drop, read_table
from shelftally.sources.workbooks import extract_lookup_entries, open_workbooks
from shelftally.workspace import materialize, new_scratch_path


def conform_feed_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform chain A's feed to the combined schema, handling duplicate and reordered headers."""
    return Feed.read(spark, data_dir, "feed_a").conform()


def conform_feed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform chain B's feed to the combined schema, cleaning text and numbers."""
    return Feed.read(spark, data_dir, "feed_b").conform()


def conform_feed_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform chain C's feed to the combined schema, enriching it with store geography."""
    return Feed.read(spark, data_dir, "feed_c").conform()


def resolve_store_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up pincode, state and city for each store code and name in chain C's feed."""
    feed = Feed.read(spark, data_dir, "feed_c")
    geocoded_df = feed.directory.locate(feed.distinct("store_code", "store_name"))
    return geocoded_df.select(
        "store_code", "store_name", "pincode", "state", "city", "row_count"
    )


def unassigned_store_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the stores whose geography is incomplete after all lookups, with the reason.

    Also write them as CSV with the fallback table's headers, leaving missing values blank for
    manual entry.
    """
    feed = Feed.read(spark, data_dir, "feed_c")
    worklist_df = materialize(
        feed.directory.unassigned(feed.distinct("store_code", "store_name"))
    )
    template_df = worklist_df.select(
        col("store_code").alias("Store_Code"),
        col("pincode").alias("Pincode"),
        nullif("state", lit(UNASSIGNED)).alias("State"),
        nullif("city", lit(UNASSIGNED)).alias("District"),
    )
    write_csv(
        template_df,
        f"{out_dir or new_scratch_path(spark, 'worklist')}/unassigned_stores.csv",
    )
    return worklist_df.select(
        "store_code", "store_name", "pincode", "state", "city", "row_count", "reason"
    )


def keyword_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each chain C store's city and state from location keywords in its name."""
    names_df = Feed(read_table(spark, data_dir, "feed_c"), CHAIN_C).distinct(
        "store_name"
    )
    geocoded_df = geocode_by_keyword(
        names_df, read_table(spark, data_dir, "place_keywords")
    )
    return geocoded_df.select("store_name", "keyword", "city", "state", "row_count")


def read_store_map_workbooks(
    spark: SparkSession, data_dir: str, chain: str = CHAIN_C.kind
) -> DataFrame:
    """Read a chain's store-to-pincode lookup from workbooks, keeping the first row per key."""
    workbooks_df = read_drop(spark, data_dir).filter(
        col("file_kind") == STORE_MAP_LAYOUT.kind
    )
    entries_df = prepare_store_map(
        extract_lookup_entries(
            open_workbooks(workbooks_df, [STORE_MAP_LAYOUT]), STORE_MAP_LAYOUT
        ),
        chain,
    )
    deduped_df = deduplicate_lookup(
        entries_df, STORE_KEYS, struct("workbook_id", "sheet_row")
    )
    return deduped_df.select(*STORE_KEYS, "pincode", "workbook_id", "sheet_row")


def sorted_combined_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all stock lines as CSV in canonical order, and return each line's sort position."""
    lines_df = read_table(spark, data_dir, "stock_history")
    row_count = lines_df.count()
    sorted_df = range_sort(lines_df, CANONICAL_ORDER, row_count)
    write_csv(
        sorted_df,
        f"{out_dir or new_scratch_path(spark, 'export')}/stock_history.csv",
        count=row_count,
    )
    # Re-sorting only the keys uses far less disk than persisting a sorted copy of the full rows.
    keys_df = range_sort(lines_df.select(*CANONICAL_ORDER), CANONICAL_ORDER, row_count)
    numbered_df = number_rows_by_run(keys_df, spark_partition_id(), "sort_position")
    return numbered_df.select(
        "src_row", "sort_position", "report_month", "account_name", "store_name"
    )


def working_subset(spark: SparkSession, data_dir: str, size: int = 50_000) -> DataFrame:
    """Return the first lines in canonical order as a deterministic subset for report design."""
    lines_df = read_table(spark, data_dir, "stock_history").select(*LINE_COLUMNS)
    return top_n_rows(lines_df, CANONICAL_ORDER, size)
