"""Look up store pincode, state and city for chains whose feeds omit them.

Three manually maintained lookup tables are used, in priority order:

1. the store map, joined on store code and name, provides the pincode;
2. the pincode master provides that pincode's state and district, which is used as the city;
3. the fallback table, joined on store code only, fills any of the three values still missing.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, upper, when

from shelftally.functions.codes import (
    MISSING_PINCODES,
    branch_code_key,
    clean_pincode,
    store_code_key,
    store_name_key,
    strip_float_suffix,
)
from shelftally.functions.text import clean_text, sentinels_to_null, trim_to_null
from shelftally.operators.lookups import (
    Lookup,
    join_lookups,
    deduplicate_lookup,
    null_safe_join,
    require_unique,
)
from shelftally.sources.layouts import CHAIN_C, UNASSIGNED
from shelftally.sources.tables import read_table
from shelftally.workspace import run_concurrently

STORE_KEYS = ("code_key", "name_key")

# Sentinel strings that spreadsheets and data tools write for missing values (case-sensitive).
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def prepare_store_map(store_map: DataFrame, chain: str = CHAIN_C.kind) -> DataFrame:
    """Filter the store map to one chain, add join keys and clean pincodes. Duplicates are kept."""
    return (
        store_map.filter(clean_text("chain_name") == chain.upper())
        .withColumns(
            {
                "code_key": branch_code_key("branch"),
                "name_key": store_name_key("br_name"),
                "pincode": clean_pincode("pincode"),
            }
        )
        .drop("chain_name", "branch", "br_name")
    )


def prepare_pincode_master(pincode_master: DataFrame) -> DataFrame:
    """Clean the pincode, state and city of each pincode master row. Duplicates are kept."""
    return pincode_master.select(
        "src_row",
        strip_float_suffix("pin_code").alias("pincode"),
        trim_to_null("state").alias("state"),
        trim_to_null("district").alias("city"),
    )


def prepare_store_fallback(store_fallback: DataFrame) -> DataFrame:
    """Derive the fallback table's join key and convert null tokens to null. Duplicates are kept."""

    def clean_column(name: str) -> Column:
        return sentinels_to_null(trim_to_null(name), NULL_TOKENS)

    return store_fallback.select(
        "src_row",
        store_code_key(clean_column("store_code")).alias("code_key"),
        strip_float_suffix(clean_column("pincode")).alias("pincode"),
        clean_column("state").alias("state"),
        clean_column("district").alias("city"),
    )


def build_pincode_lookup(pincode_master: DataFrame) -> DataFrame:
    """Build the state and city lookup, keeping the first row per pincode."""
    return deduplicate_lookup(prepare_pincode_master(pincode_master), ["pincode"]).drop(
        "src_row"
    )


def build_fallback_lookup(store_fallback: DataFrame) -> DataFrame:
    """Build the fallback pincode, state and city lookup, keeping the first row per code key."""
    return deduplicate_lookup(
        prepare_store_fallback(store_fallback), ["code_key"]
    ).drop("src_row")


def with_store_keys(df: DataFrame) -> DataFrame:
    """Add the normalized join keys used by the store lookups."""
    return df.withColumns(
        {
            "code_key": store_code_key("store_code"),
            "name_key": store_name_key("store_name"),
        }
    )


@dataclass(frozen=True)
class StoreLookups:
    """The three geography lookups for one chain, each with one row per key.

    They are computed on first use and reused across tables and micro-batches.
    """

    stores: DataFrame
    pincodes: DataFrame
    fallback: DataFrame

    @classmethod
    def from_tables(
        cls,
        store_map: DataFrame,
        pincode_master: DataFrame,
        store_fallback: DataFrame,
        chain: str = CHAIN_C.kind,
    ) -> Self:
        """Clean and deduplicate the raw tables, keeping the first row per key."""
        stores_df = deduplicate_lookup(
            prepare_store_map(store_map, chain), STORE_KEYS
        ).drop("src_row")
        return cls(
            stores_df,
            build_pincode_lookup(pincode_master),
            build_fallback_lookup(store_fallback),
        )

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, chain: str = CHAIN_C.kind
    ) -> Self:
        """Build the store lookups from the tables in an input directory."""
        table_names = ("store_map", "pincode_master", "store_fallback")
        return cls.from_tables(
            *(read_table(spark, data_dir, name) for name in table_names), chain
        )

    def verify(self) -> None:
        """Raise if any lookup has duplicate keys, which would cause join fan-out."""
        run_concurrently(
            self.stores.sparkSession,
            partial(require_unique, self.stores, STORE_KEYS, "store_map"),
            partial(require_unique, self.pincodes, ["pincode"], "pincode_master"),
            partial(require_unique, self.fallback, ["code_key"], "store_fallback"),
        )

    def prepare(self) -> list[Lookup]:
        """Compute the lookups ahead of their first use."""
        return self._lookups

    def locate(self, df: DataFrame) -> DataFrame:
        """Set ``pincode``, ``state`` and ``city`` by looking up each row's store code and name."""
        joined_df = join_lookups(with_store_keys(df), *self._lookups)
        geo_cols = {
            name: coalesce(f"_main_{name}", f"_fallback_{name}", lit(default))
            for name, default in (
                ("pincode", None),
                ("state", UNASSIGNED),
                ("city", UNASSIGNED),
            )
        }
        return joined_df.withColumns(geo_cols).select(
            *dict.fromkeys([*df.columns, *geo_cols])
        )

    def unassigned(self, stores_df: DataFrame) -> DataFrame:
        """Given distinct stores, return those with incomplete geography and a ``reason`` code."""
        incomplete_df = self.locate(stores_df).filter(
            col("pincode").isNull() | lit(UNASSIGNED).isin(col("state"), col("city"))
        )
        known_codes_df = self.stores.select(
            "code_key", lit(True).alias("_code_known")
        ).distinct()
        known_pincodes_df = self.pincodes.select("pincode", lit(True).alias("_listed"))
        reasons_df = null_safe_join(self.stores, known_pincodes_df, ["pincode"]).select(
            *STORE_KEYS,
            when(col("pincode").isNull(), "NO_PINCODE")
            .when(col("_listed"), "MASTER_INCOMPLETE")
            .otherwise("PINCODE_UNLISTED")
            .alias("_entry_fault"),
        )
        joined_df = null_safe_join(
            with_store_keys(incomplete_df), reasons_df, STORE_KEYS
        )
        unmatched_reason = when(col("_code_known"), "NAME_DIFFERS").otherwise(
            "CODE_UNKNOWN"
        )
        return null_safe_join(joined_df, known_codes_df, ["code_key"]).select(
            *incomplete_df.columns,
            coalesce("_entry_fault", unmatched_reason).alias("reason"),
        )

    @cached_property
    def _lookups(self) -> list[Lookup]:
        def build_lookup(df: DataFrame, keys: tuple[str, ...], prefix: str) -> Lookup:
            geo_df = df.select(
                *keys,
                sentinels_to_null(col("pincode"), MISSING_PINCODES).alias(
                    f"{prefix}_pincode"
                ),
                upper("state").alias(f"{prefix}_state"),
                upper("city").alias(f"{prefix}_city"),
            )
            return Lookup.measure(geo_df, keys)

        return run_concurrently(
            self.stores.sparkSession,
            partial(
                build_lookup,
                null_safe_join(self.stores, self.pincodes, ["pincode"]),
                STORE_KEYS,
                "_main",
            ),
            partial(build_lookup, self.fallback, ("code_key",), "_fallback"),
        )
