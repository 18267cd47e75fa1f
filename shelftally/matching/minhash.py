"""Fuzzy name matching by trigram Jaccard similarity, using MinHash locality-sensitive hashing (LSH).

Two names are a candidate pair only if a full band of their MinHash values matches. A bitmap filter
prunes most candidates, and exact similarity is computed for the rest. Band size grows with the list
to reduce false positives, until the required number of bands reaches its limit. Beyond that, both
the shuffle size and the comparisons per name grow linearly with the list.
"""

import json
import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    bit_count,
    call_function,
    col,
    explode,
    floor,
    from_json,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
)

from shelftally.functions.text import substrings
from shelftally.matching.trigrams import best_matches, deduplicate_texts

# A pair exactly at the threshold matches in this many bands on average, with a 2% miss rate.
_EXPECTED_BAND_MATCHES = 5.5
_MAX_BAND_SIZE = 16
# Each name is shuffled once per band, and a larger band size needs more bands for the same recall.
_MAX_BANDS = 200
_MATCHING_HASHES_PER_POSITION = 16
# Number of 64-bit words in each name's trigram bitmap.
_BITMAP_WORDS = 2


def most_similar(wanted: DataFrame, known: DataFrame, threshold: float) -> DataFrame:
    """Approximate :func:`shelftally.matching.trigrams.most_similar`, with rare false negatives.

    The chance of missing a text's best match is about 2% at the threshold, and falls fast above it.
    """
    texts_df = deduplicate_texts(wanted, known)
    is_known = col("entry").isNotNull()
    pairs_df = find_candidate_pairs(
        texts_df.filter(col("wanted") & ~is_known), texts_df.filter(is_known), threshold
    )
    query_trigrams, known_trigrams = (
        substrings(name, 3) for name in ("text", "known_text")
    )
    intersection_size = size(array_intersect(query_trigrams, known_trigrams))
    similarity = intersection_size / (
        col("size") + col("known_size") - intersection_size
    )
    fuzzy_df = best_matches(pairs_df.withColumn("similarity", similarity))
    exact_df = texts_df.filter(col("wanted") & is_known).withColumn(
        "similarity", lit(1.0)
    )
    return fuzzy_df.filter(col("similarity") >= threshold).union(
        exact_df.select(*fuzzy_df.columns)
    )


def find_candidate_pairs(
    queries: DataFrame, known: DataFrame, threshold: float
) -> DataFrame:
    """Pair each ``text`` with a ``known_text`` and its ``entry`` once per matching LSH band.

    Pairs that cannot reach the threshold are filtered out. The rest can far outnumber the names, so
    they are not deduplicated, which would require a shuffle.
    """
    band = explode(_compute_band_hashes(known.count(), threshold)).alias("band")
    summary = _build_trigram_summary()
    query_columns = ["text", *summary]
    known_columns = [col(name).alias(f"known_{name}") for name in query_columns]
    index_df = known.withColumns(summary).select(*known_columns, "entry", band)
    probes_df = queries.withColumns(summary).select(*query_columns, band)
    return (
        probes_df.hint("shuffle_hash")
        .join(index_df, "band")
        .filter(_can_reach(threshold))
        .drop("band")
    )


def _build_trigram_summary() -> dict[str, Column]:
    """Build the trigram set ``size`` and bitmap columns for ``text``. Each trigram toggles one bit."""
    trigrams = substrings("text", 3)
    zero = lit(0).cast("long")
    bit_positions = transform(
        trigrams, lambda gram: pmod(F.hash(gram), lit(64 * _BITMAP_WORDS))
    )

    def build_bitmap_word(word_idx: int) -> Column:
        def toggle_bit(acc: Column, position: Column) -> Column:
            is_in_word = (floor(position / 64) == word_idx).cast("long")
            return acc.bitwiseXOR(call_function("shiftleft", is_in_word, position % 64))

        return aggregate(bit_positions, zero, toggle_bit)

    return {
        "size": size(trigrams),
        **{f"bits_{n}": build_bitmap_word(n) for n in range(_BITMAP_WORDS)},
    }


def _can_reach(threshold: float) -> Column:
    """Check whether an upper bound on a pair's Jaccard similarity meets the threshold.

    No true match is rejected: the bitmaps never differ in more bits than the names do in trigrams.
    """
    hamming_distance = sum(
        bit_count(col(f"bits_{n}").bitwiseXOR(col(f"known_bits_{n}")))
        for n in range(_BITMAP_WORDS)
    )
    total_size = col("size") + col("known_size")
    return (total_size - hamming_distance) / (
        total_size + hamming_distance
    ) >= threshold


def _compute_band_hashes(n_known: int, threshold: float) -> Column:
    """Return one hash per LSH band of ``text``. All bands sample the same MinHash signature."""
    neg_log_collision_rate = math.log(max(n_known, 1)) / 3
    neg_log_threshold = max(-math.log(threshold), 1e-9)
    band_size_limit = math.floor(
        math.log(_MAX_BANDS / _EXPECTED_BAND_MATCHES) / neg_log_threshold
    )
    band_size = max(
        min(
            round(neg_log_collision_rate / neg_log_threshold),
            band_size_limit,
            _MAX_BAND_SIZE,
        ),
        1,
    )
    n_hashes = round(_MATCHING_HASHES_PER_POSITION * band_size / threshold)
    rng = random.Random(0)
    n_bands = math.ceil(_EXPECTED_BAND_MATCHES / threshold**band_size)
    band_indices = [rng.sample(range(n_hashes), band_size) for _ in range(n_bands)]

    def compute_signature(trigram_hashes: Column) -> Column:
        def compute_minhash(seed: Column) -> Column:
            return array_min(
                transform(trigram_hashes, lambda x: F.hash(x.bitwiseXOR(seed)))
            )

        return transform(
            lit([rng.getrandbits(31) for _ in range(n_hashes)]), compute_minhash
        )

    def hash_bands(signature: Column) -> Column:
        bands = from_json(lit(json.dumps(band_indices)), "array<array<int>>")
        return transform(
            bands, lambda band: xxhash64(transform(band, lambda n: signature[n]))
        )

    # Wrap each intermediate result in a single-element array so it is evaluated once, not per use.
    trigram_hashes = array(transform(substrings("text", 3), lambda gram: F.hash(gram)))
    return transform(transform(trigram_hashes, compute_signature), hash_bands)[0]
