"""Predict a merchant's category from its name."""

from datetime import date

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max

from spendlink.functions.dates import date_literal
from spendlink.functions.expressions import aliased_columns, quoted
from spendlink.functions.names import character_ngrams, distinct_words
from spendlink.matching.pairs import normalize_names
from spendlink.operators.joins import lookup_join
from spendlink.operators.ordering import with_global_row_number
from spendlink.sources.checkpoints import checkpoint_with_metrics

_NUM_HASH_FEATURES = 2**16


def get_known_categories(transactions: DataFrame) -> DataFrame:
    """Return each merchant name with its most frequent category, if any, and its first transaction date."""
    mode_expr = "min(IF(merchant_category IS NULL, NULL, struct(-uses, merchant_category))).merchant_category"
    return (
        transactions.filter("merchant_name IS NOT NULL")
        .groupBy("merchant_name", "merchant_category")
        .agg(*aliased_columns(uses="count(*)", first_date="min(txn_date)"))
        .groupBy("merchant_name")
        .agg(*aliased_columns(known_category=mode_expr, first_date="min(first_date)"))
    )


def _with_terms(names: DataFrame) -> DataFrame:
    """Add hashed word and character 4-gram features. The n-grams tolerate missing spaces, truncation and typos."""
    normalized_df = normalize_names(names, "merchant_name").selectExpr(
        "*", "regexp_replace(clean_name, '[ 0-9]', '') AS solid"
    )
    terms_df = normalized_df.selectExpr(
        "*",
        f"array_union({distinct_words('clean_name')}, {character_ngrams('solid', 4)}) AS terms",
    )
    hashed_df = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    ).transform(terms_df)
    return hashed_df.select(*map(quoted, names.columns), "features")


def train_category_model(names: DataFrame, path: str) -> None:
    """Fit naive Bayes to predict ``known_category`` from ``merchant_name``, and save it with its label mapping."""
    categories = with_global_row_number(
        names.select("known_category").distinct(), ["known_category"]
    )
    labels = categories.selectExpr("known_category", "double(position - 1) AS label")
    labels.write.parquet(f"{path}/categories")
    NaiveBayes(smoothing=0.3).fit(
        _with_terms(lookup_join(names, labels, ["known_category"]))
    ).save(f"{path}/model")


def predict_categories(names: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_category`` and its ``confidence`` using a saved model."""
    labels = names.sparkSession.read.schema(
        "known_category string, label double"
    ).parquet(f"{path}/categories")
    scored_df = NaiveBayesModel.load(f"{path}/model").transform(_with_terms(names))
    confidence = F.round(array_max(vector_to_array("probability")), 6).alias(
        "confidence"
    )
    predictions = scored_df.select(
        *map(quoted, names.columns), "prediction", confidence
    )
    decoded_df = lookup_join(
        predictions, labels.toDF("predicted_category", "prediction"), ["prediction"]
    )
    return decoded_df.select(
        *map(quoted, names.columns), "predicted_category", "confidence"
    )


def impute_merchant_category(
    transactions: DataFrame, train_before: date, model_path: str
) -> DataFrame:
    """Train on labeled names first seen before ``train_before``, and predict a category for all other names."""
    train_filter = f"coalesce(known_category IS NOT NULL AND first_date < {date_literal(train_before)}, false)"
    names, metrics = checkpoint_with_metrics(
        get_known_categories(transactions), examples=f"count_if({train_filter})"
    )
    inference_df = names.filter(f"NOT {train_filter}").drop("first_date")
    if not metrics["examples"]:
        return inference_df.selectExpr(
            "*", "string(NULL) AS predicted_category", "0D AS confidence"
        )
    train_category_model(names.filter(train_filter), model_path)
    return predict_categories(inference_df, model_path)
