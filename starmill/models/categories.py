"""Category suggestions for free text that the rules do not match or may have misclassified."""

from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    log1p,
    regexp_extract_all,
    size,
    when,
)

from starmill.functions.labels import (
    classify,
    first_matching_label,
    classify_multilabel,
)
from starmill.plans.intake.spellings import category_spelling_counts
from starmill.sources.scratch import materialize
from starmill.sources.staging import Staging
from starmill.vocabulary import CATEGORY_RULES

# A rule with a fragment this short matches inside unrelated words, as RA does in "para" and "coleira".
_BROAD_FRAGMENT_LENGTH = 2

_NUM_HASHED_FEATURES = 2**13


def _low_confidence_reason(spelling: Column) -> Column:
    """Return the reason the rule-based label is unreliable, or null if it is reliable."""
    match_count = size(classify_multilabel(spelling, CATEGORY_RULES))
    mid_word_matches = (
        spelling.contains(fragment) & ~spelling.rlike(rf"\b\Q{fragment}\E")
        for fragment in CATEGORY_RULES
        if len(fragment) <= _BROAD_FRAGMENT_LENGTH
    )
    reasons = [
        (match_count == 0, "no_rule"),
        (match_count > 1, "several_rules"),
        (reduce(or_, mid_word_matches, lit(False)), "broad_rule"),
    ]
    return first_matching_label(reasons, default=None)


def _with_features(spellings: DataFrame) -> DataFrame:
    """Add hashed features from words and character bigrams and trigrams, for robustness to typos."""
    padded = concat(lit(" "), "spelling", lit(" "))
    patterns = (r"(?s)(?=(..))", r"(?s)(?=(...))", r"( \S++)")
    tokenized = spellings.withColumn(
        "pieces", concat(*(regexp_extract_all(padded, lit(p), 1) for p in patterns))
    )
    hashing_tf = HashingTF(
        inputCol="pieces",
        outputCol="hashed",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    return Normalizer(inputCol="hashed", outputCol="features").transform(
        hashing_tf.transform(tokenized)
    )


def category_suggest_model(
    spark: SparkSession, source: str, min_confidence: float = 0.6
) -> DataFrame:
    """Suggest a category for each spelling that matches no rule, multiple rules or only a broad rule.

    A logistic regression is trained on the spellings that reliably match exactly one rule.
    `suggested_category` is null when `confidence` is below `min_confidence`, e.g. for unknown product types.
    """
    spelling = col("spelling")
    spellings = materialize(
        category_spelling_counts(Staging(spark, source).orders).withColumns(
            {
                "doubt": _low_confidence_reason(spelling),
                "rule_category": classify(spelling, CATEGORY_RULES),
            }
        )
    )
    high_confidence_df = spellings.filter(isnull("doubt"))
    low_confidence_df = spellings.filter(isnotnull("doubt"))
    labels = sorted(
        label
        for (label,) in high_confidence_df.select("rule_category").distinct().collect()
    )
    if len(labels) < 2:
        return low_confidence_df.selectExpr(
            "*", "CAST(NULL AS string) AS suggested_category", "0D AS confidence"
        )

    # Log-scale the weights so that frequent spellings count for more without dominating rare ones.
    training_df = _with_features(high_confidence_df).withColumns(
        {
            "label": array_position(lit(labels), col("rule_category")) - 1,
            "weight": log1p("order_count"),
        }
    )
    model = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=1e-4,
        standardization=False,
        fitIntercept=False,
        maxIter=20,
    ).fit(training_df)
    confidence = array_max(vector_to_array("probability"))
    suggestion = when(
        confidence >= min_confidence, get(lit(labels), col("prediction").cast("int"))
    )
    return model.transform(_with_features(low_confidence_df)).select(
        *spellings.columns,
        suggestion.alias("suggested_category"),
        confidence.alias("confidence"),
    )
