"""Predicts an article's main tag from its text with a naive Bayes classifier."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import as_utc
from tickerloom.operators.cards import Site
from tickerloom.operators.mentions import TEXT_COLUMNS
from tickerloom.sources.scratch import materialize

# Feature hashing bounds the model size regardless of how large the vocabulary grows.
_NUM_HASH_FEATURES = 1 << 16


def predict_tags(
    articles: DataFrame, test_start_time: datetime, tags: Sequence[str] = Site.tags
) -> DataFrame:
    """Return ``predicted_tag`` and the actual ``tag`` for each article collected at or after ``test_start_time``.

    The model is trained on articles collected earlier. Articles whose tag is not in ``tags`` are excluded.
    """
    text = F.lower(F.concat_ws(" ", *TEXT_COLUMNS))
    labeled_df = articles.select(
        "news_url",
        F.regexp_extract("page_path", r"/tags/([^/]*)\z", 1).alias("tag"),
        (F.col("news_collection_time") < as_utc(test_start_time)).alias("is_training"),
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0).alias("words"),
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
        inputCol="words",
        outputCol="features",
    )
    examples = hashing_tf.transform(
        materialize(labeled_df.filter(F.col("tag").isin(*tags)))
    )
    train_df = examples.filter("is_training")
    test_df = examples.filter("NOT is_training")

    train_tags = sorted(train_df.agg(F.collect_set("tag")).first()[0])
    if len(train_tags) < 2:
        return test_df.select(
            "news_url", "tag", F.lit((train_tags or tags)[0]).alias("predicted_tag")
        )
    tag_array = F.lit(train_tags)
    model = NaiveBayes(smoothing=0.1).fit(
        train_df.withColumn("label", F.array_position(tag_array, F.col("tag")) - 1)
    )
    predicted_tag = F.get(tag_array, F.col("prediction").cast("int")).alias(
        "predicted_tag"
    )
    return model.transform(test_df).select("news_url", "tag", predicted_tag)
