"""Predict a product's therapy area from its name, since drug name stems indicate the drug class."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, concat, get, lit, lower, upper, when

from shelftally.functions.text import substrings
from shelftally.model.categories import with_therapy_area
from shelftally.operators.lookups import first_row_per_key
from shelftally.workspace import materialize

# One in this many mapped names is held out to measure accuracy.
_TEST_SPLIT_MODULUS = 5
_NGRAM_SIZE = 4
_NUM_FEATURES = 2**16


def label_product_names(clean_df: DataFrame, category_map: DataFrame) -> DataFrame:
    """Label each product name with its earliest row's therapy area and assign a ``data_split``."""
    grouped = clean_df.filter(col("product_name").isNotNull()).groupBy(
        "product_name", "category"
    )
    earliest_df = grouped.agg(F.min("src_row").alias("src_row"))
    names = first_row_per_key(
        earliest_df, ["product_name"], "src_row", ["src_row", "category"]
    )
    split = (
        when(col("clean_therapy_area").isNull(), "unmapped")
        .when(col("src_row") % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return with_therapy_area(names, category_map).select(
        "product_name", "clean_therapy_area", split.alias("data_split")
    )


def predict_areas(names: DataFrame) -> DataFrame:
    """Add ``predicted_area`` and ``confidence`` using naive Bayes on the names' character n-grams.

    The model is fitted on the 'train' split only. Its size depends only on the number of areas.
    """
    names = materialize(names)
    is_training = col("data_split") == "train"
    indexer = StringIndexer(inputCol="clean_therapy_area", outputCol="label")
    indexer_model = indexer.fit(names.filter(is_training))
    if len(indexer_model.labels) < 2:
        only_area = lit(next(iter(indexer_model.labels), None)).cast("string")
        confidence = lit(float(len(indexer_model.labels)))
        return names.withColumns(
            {"predicted_area": only_area, "confidence": confidence}
        )

    # Upper-lower-upper case folding normalizes letters with several case forms, such as U+00DF.
    normalized = upper(lower(upper("product_name")))
    ngrams_df = names.withColumn(
        "grams", substrings(concat(lit(" "), normalized, lit(" ")), _NGRAM_SIZE)
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    features_df = hashing_tf.transform(ngrams_df)
    model = NaiveBayes(smoothing=0.1).fit(
        indexer_model.transform(features_df.filter(is_training))
    )
    return model.transform(features_df).select(
        *names.columns,
        get(lit(list(indexer_model.labels)), col("prediction").cast("int")).alias(
            "predicted_area"
        ),
        array_max(vector_to_array("probability")).alias("confidence"),
    )
