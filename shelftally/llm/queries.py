"""Queries that run the corpus operators on an input directory with production parameters.

Where an operator returns texts or ids, its query returns their digests, which are cheap to store
and to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from shelftally.llm import (
    bpe,
    curriculum,
    language_id,
    neighbours,
    personal_data,
    quality_rules,
    repeated_passages,
    simhash,
    token_files,
)
from shelftally.llm.columns import WHITE_SPACE_PATTERN, word_count
from shelftally.llm.text_statistics import with_statistics
from shelftally.llm.word_cache import load_cached_encoder, resolve_tokenizer_path
from shelftally.workspace import materialize, new_scratch_path, stage

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# Source weights at the start, middle and end of training, averaging 1, 2 and 3. The low weight
# decreases, the medium weight stays constant, and the high weight increases.
SCHEDULES = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.5, 3.0, 3.5))
QUERY_STRIDE = 50


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", *columns
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training to measure accuracy."""
    fold = crc32(col("doc_id").cast("string")) % 3
    documents = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    identifier = language_id.train_identifier(documents.filter(~col("held_out")))
    return language_id.identify_languages(documents.drop("lang"), identifier).drop(
        "text"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-confidence PII span counts and digest, and all spans as text."""

    def filter_spans(recognizer: personal_data.Recognizer) -> Column:
        return F.filter("personal_data", lambda span: span.kind == recognizer.kind)

    def format_spans(recognizers: tuple[personal_data.Recognizer, ...]) -> Column:
        spans = concat(*map(filter_spans, recognizers))
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    high_confidence = personal_data.HIGH_CONFIDENCE_RECOGNIZERS
    return personal_data.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(recognizer)).cast("long").alias(f"n_{recognizer.kind}")
            for recognizer in high_confidence
        ),
        sha2(format_spans(high_confidence), 256).alias("base_sha256"),
        format_spans(personal_data.RECOGNIZERS).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = bpe.load_codec(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    id_list = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(_read_documents(spark, data_dir), codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(id_list, 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def packed_token_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as bit-packed token ids and read back document offsets and checksums."""
    path = output or new_scratch_path(spark, "token-files")
    encoder = load_cached_encoder(
        resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    )
    documents = _read_documents(spark, data_dir)
    token_files.write_token_files(
        documents, path, encoder.vocabulary_size, "text", encoder, END_OF_DOCUMENT
    )
    stored = token_files.read_token_files(spark, path, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples per document, ordered by first use."""
    documents = _read_documents(spark, data_dir, "source")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    assigned = curriculum.assign_positions(
        doc_sizes, curriculum.assign_schedules_round_robin(SCHEDULES)
    )
    return assigned.select(
        *("doc_id", "size", "source_size", "target"),
        (col("size") * size("positions")).alias("taken"),
        "source",
        get("positions", 0).alias("first_position"),
    ).orderBy(asc_nulls_last("first_position"), "source", "doc_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a text digest."""
    deduplicated = repeated_passages.remove_repeated_passages(
        _read_documents(spark, data_dir)
    )
    digest = sha2(trim(regexp_replace("kept_text", WHITE_SPACE_PATTERN, " ")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for each id divisible by 50."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    query_vectors = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.find_nearest_neighbours(embeddings, query_vectors)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes its language and source's rules."""
    documents = _read_documents(spark, data_dir, *quality_rules.GROUP_KEYS)
    stats_df = stage(with_statistics(documents).drop("text"), "text-statistics")
    return quality_rules.evaluate_quality(stats_df).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )
