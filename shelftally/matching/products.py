"""Match chain product codes to SKUs: find unmatched codes, suggest SKUs and group related codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from shelftally.functions.amounts import sum_amount, sum_amount_or_zero
from shelftally.matching import minhash, trigrams
from shelftally.matching.trigrams import normalize_for_matching
from shelftally.model.skus import CHAIN_PRODUCT_KEY, has_sku, build_sku_lookup
from shelftally.operators.components import connected_components
from shelftally.operators.lookups import Lookup, join_lookups
from shelftally.operators.stacking import union_by_name
from shelftally.workspace import materialize


def find_unmatched_codes(clean_stock: DataFrame, sku_reference: DataFrame) -> DataFrame:
    """Return the chain codes that map to the unknown SKU, with the reason and stock value.

    ``reason`` is NOT_LISTED if the code is not in the reference, or NO_SKU if its first entry has
    no SKU.
    """
    is_matched = has_sku().eqNullSafe(True).alias("_matched")
    sku_lookup = build_sku_lookup(sku_reference).select(*CHAIN_PRODUCT_KEY, is_matched)
    joined = join_lookups(clean_stock, Lookup.measure(sku_lookup, CHAIN_PRODUCT_KEY))
    reason = when(col("_matched").isNull(), "NOT_LISTED").when(
        ~col("_matched"), "NO_SKU"
    )
    group_columns = [*CHAIN_PRODUCT_KEY, "reason"]
    return (
        joined.withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .groupBy(*group_columns, "store_code")
        .agg(
            F.min(struct("src_row", "product_name")).alias("_first"),
            count("*").alias("row_count"),
            sum_amount("stock_cost_value").alias("total_cost"),
        )
        .groupBy(*group_columns)
        .agg(
            F.min("_first").product_name.alias("product_name"),
            F.sum("row_count").alias("row_count"),
            count("*").alias("distinct_stores"),
            sum_amount("total_cost").alias("total_cost"),
        )
    )


def suggest_skus(
    codes: DataFrame,
    sku_reference: DataFrame,
    threshold: float = 0.5,
    exact: bool = False,
) -> DataFrame:
    """Fuzzy-match each named chain code to the most similar reference product from any chain.

    The ``exact`` search has no false negatives, but its comparisons per name grow with the size of
    the reference table.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    most_similar = trigrams.most_similar if exact else minhash.most_similar
    queries = materialize(
        codes.select(
            *CHAIN_PRODUCT_KEY, normalize_for_matching("product_name").alias("text")
        )
    )
    candidates = sku_reference.filter(has_sku()).select(
        col("src_row").alias("entry"),
        "sku_no",
        normalize_for_matching("product_name").alias("text"),
    )
    best_matches = most_similar(queries, candidates, threshold).join(
        candidates.drop("text"), "entry"
    )
    return join_lookups(
        queries, Lookup.measure(best_matches, ["text"], "inner")
    ).select(
        *CHAIN_PRODUCT_KEY, col("entry").alias("reference_row"), "sku_no", "similarity"
    )


def build_code_families(clean_stock: DataFrame, sku_reference: DataFrame) -> DataFrame:
    """Group the reference's chain codes into families: connected components over shared SKUs.

    A family is identified by its lowest SKU. Only reissued codes create edges between SKUs, so the
    graph is much smaller than the reference table.
    """
    mappings = (
        sku_reference.filter(has_sku()).select(*CHAIN_PRODUCT_KEY, "sku_no").dropna()
    )
    lowest_skus = mappings.groupBy(*CHAIN_PRODUCT_KEY).agg(
        F.min("sku_no").alias("node")
    )
    code_lookup = Lookup.measure(lowest_skus, CHAIN_PRODUCT_KEY)
    edges = (
        join_lookups(mappings, code_lookup)
        .select("node", "sku_no")
        .toDF("left", "right")
    )
    component_lookup = Lookup.measure(connected_components(edges), ["node"])

    def with_component(nodes: DataFrame) -> DataFrame:
        return join_lookups(nodes, component_lookup).withColumn(
            "component", coalesce("component", "node")
        )

    costs = clean_stock.groupBy(*CHAIN_PRODUCT_KEY).agg(
        sum_amount("stock_cost_value").alias("cost")
    )
    skus = mappings.select("sku_no").distinct().withColumn("node", col("sku_no"))
    families = (
        with_component(
            union_by_name(
                [code_lookup.table.join(costs, list(CHAIN_PRODUCT_KEY), "left"), skus]
            )
        )
        .groupBy("component")
        .agg(
            F.min("sku_no").alias("family_sku"),
            count("product_code").alias("family_codes"),
            count("sku_no").alias("family_skus"),
            sum_amount_or_zero("cost").alias("family_cost"),
        )
    )
    members = join_lookups(
        with_component(code_lookup.table), Lookup.measure(families, ["component"])
    )
    return members.drop("node", "component")
