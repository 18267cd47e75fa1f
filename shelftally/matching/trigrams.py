"""Exact best-match search by trigram Jaccard similarity, without an all-pairs comparison.

This uses prefix, size and position filtering (Xiao, Wang, Lin and Yu, WWW 2008). With each name's
trigrams sorted by ascending frequency, two similar names must share a trigram in their prefixes,
so common trigrams such as TAB are never joined on. Most remaining candidate pairs are pruned by
comparing two 64-bit bitmap signatures (Sandes, Teodoro and Melo, Information Systems 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    upper,
    when,
    xxhash64,
)

from shelftally.functions.text import substrings
from shelftally.operators.lookups import Lookup, join_lookups
from shelftally.operators.stacking import union_by_name
from shelftally.workspace import repartition_across_cores, materialize

# An alphanumeric trigram is encoded as a base-36 integer.
_NUM_TRIGRAMS = 36**3
# The join key also includes the trigram count, in buckets about 12% wide.
_SIZE_BUCKETS_PER_LOG_UNIT = 8
# To limit join skew, names with a frequent trigram are salted into blocks of about this size.
_NAMES_PER_BLOCK = 5_000
# Keeps floating-point error from tightening a bound.
_EPSILON = 1e-9


def normalize_for_matching(name: Column | str) -> Column:
    """Strip everything except ASCII letters and digits from a name and convert it to upper case."""
    return upper(regexp_replace(name, "[^A-Za-z0-9]+", ""))


def deduplicate_texts(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """Deduplicate texts of 3 or more characters, with the lowest ``entry`` and a ``wanted`` flag."""
    texts = (
        union_by_name(
            [
                known.select("text", "entry"),
                wanted.select("text", lit(True).alias("wanted")),
            ]
        )
        .filter(length("text") >= 3)
        .groupBy("text")
        .agg(F.min("entry").alias("entry"), F.max("wanted").alias("wanted"))
    )
    return materialize(repartition_across_cores(texts, "text"))


def most_similar(wanted: DataFrame, known: DataFrame, threshold: float) -> DataFrame:
    """Return the best known ``entry`` and its ``similarity`` per distinct ``text`` in ``wanted``.

    Texts must be normalized with :func:`normalize_for_matching`. Those with no match at or above
    ``threshold`` are dropped. Exact matches skip the search; other ties go to the lowest ``entry``.

    The first pass probes the index with only each text's rarest known trigram. The best similarity
    found becomes that text's threshold for the full search, which then needs few or no more probes.
    """
    texts = _tokenize(deduplicate_texts(wanted, known))
    is_known = col("entry").isNotNull()
    index = _build_prefix_index(texts.filter(is_known), threshold)
    exact_matches = texts.filter(col("wanted") & is_known).withColumn(
        "similarity", lit(1.0)
    )
    unseen_count = F.size(
        F.filter("tokens", lambda token: token < _NUM_TRIGRAMS)
    ).alias("unseen")
    queries = texts.filter(col("wanted") & ~is_known).select(
        "text", "tokens", "bits", unseen_count
    )
    initial_probes = _build_probes(
        queries.withColumn("floor", lit(threshold)), col("at") == col("unseen")
    )
    initial_matches = materialize(best_matches(_find_matches(initial_probes, index)))
    refined_queries = queries.join(
        initial_matches.select("text", "similarity"), "text", "left"
    ).select(*queries.columns, coalesce("similarity", lit(threshold)).alias("floor"))
    remaining_probes = _build_probes(refined_queries, col("at") > col("unseen"))
    fuzzy_matches = best_matches(
        initial_matches.unionByName(_find_matches(remaining_probes, index))
    )
    return fuzzy_matches.unionByName(exact_matches.select(*fuzzy_matches.columns))


def _tokenize(texts: DataFrame) -> DataFrame:
    """Add ``tokens``: the trigrams as integers, sorted by document frequency in the known texts.

    Also add the bitmap signature ``bits``. Each trigram flips one bit, so the Hamming distance
    between two signatures is a lower bound on the number of trigrams in which the texts differ.
    """
    trigrams = texts.select("*", explode(substrings("text", 3)).alias("gram"))
    frequencies = trigrams.groupBy("gram").agg(count("entry").alias("spread"))
    token = col("spread") * _NUM_TRIGRAMS + conv("gram", 36, 10).cast("long")
    token_lookup = Lookup.measure(
        frequencies.select("gram", token.alias("token")), ["gram"]
    )
    sorted_tokens = sort_array(collect_list("token")).alias("tokens")
    bit = call_function("shiftleft", lit(1).cast("long"), pmod(F.hash("gram"), lit(64)))
    signature = bit_xor(bit).alias("bits")
    return materialize(
        join_lookups(trigrams, token_lookup)
        .groupBy(*texts.columns)
        .agg(sorted_tokens, signature)
    )


def _size_bucket(size: Column) -> Column:
    return floor(log(size) * _SIZE_BUCKETS_PER_LOG_UNIT)


def _build_prefix_index(known: DataFrame, threshold: float) -> DataFrame:
    """Index each known text by its prefix: the tokens that can be the first shared with a match."""
    size = F.size("tokens")
    prefix = F.slice(
        "tokens", 1, (size - ceil(size * threshold - _EPSILON) + 1).cast("int")
    )
    return known.select(
        "entry",
        col("tokens").alias("entry_tokens"),
        col("bits").alias("entry_bits"),
        _size_bucket(size).alias("size_class"),
        posexplode(prefix).alias("entry_at", "token"),
    )


def _build_probes(queries: DataFrame, chosen: Column) -> DataFrame:
    """Explode each query into one probe per ``chosen`` token and feasible size bucket.

    The size bounds assume that the token is the first one shared with the candidate.
    """
    size = F.size("tokens")
    min_similarity = col("floor")
    min_size = greatest(ceil(size * min_similarity - _EPSILON), lit(1))
    max_size = floor(
        (size - col("at")) * (1 + min_similarity) / min_similarity - size + _EPSILON
    )
    size_buckets = sequence(_size_bucket(min_size), _size_bucket(max_size))
    return (
        queries.select("*", posexplode("tokens").alias("at", "token"))
        .filter(chosen & (min_size <= max_size))
        .withColumn("size_class", explode(size_buckets))
    )


def _find_matches(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Return the candidate pairs that meet their query's threshold, with their exact similarity."""
    size = F.size("tokens")
    entry_size = F.size("entry_tokens")
    min_similarity = col("floor")
    hamming_distance = bit_count(col("bits").bitwiseXOR(col("entry_bits")))
    max_overlap = least(
        size - col("at"),
        entry_size - col("entry_at"),
        (size + entry_size - hamming_distance) / 2,
    )
    can_meet_threshold = (
        max_overlap * (1 + min_similarity)
        >= (size + entry_size) * min_similarity - _EPSILON
    )
    overlap = F.size(array_intersect("tokens", "entry_tokens"))
    similarity = when(can_meet_threshold, overlap / (size + entry_size - overlap))
    num_blocks = floor(col("token") / (_NUM_TRIGRAMS * _NAMES_PER_BLOCK)) + 1
    salted_index = index.withColumn("block", pmod(xxhash64("entry"), num_blocks))
    return (
        probes.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
        .join(salted_index, ["token", "size_class", "block"])
        .filter(similarity >= min_similarity)
        .select("text", "entry", similarity.alias("similarity"))
    )


def best_matches(matches: DataFrame) -> DataFrame:
    """Keep the match with the highest ``similarity`` per ``text``; ties go to the lowest ``entry``."""
    best_match = min_by(
        struct("entry", "similarity"), struct(-col("similarity"), "entry")
    )
    return (
        matches.groupBy("text").agg(best_match.alias("best")).select("text", "best.*")
    )
