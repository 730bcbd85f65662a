"""Add embeddings to names, from a precomputed table or an encoder."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.types import ArrayType, FloatType

from spendlink.functions.expressions import aliased_columns, quoted, unique_column_name
from spendlink.functions.names import character_ngrams, clean_name
from spendlink.operators.joins import lookup_join, spread

# Models are passed as loaders, which run once per task and return a batch inference function.
# For an encoder, that function takes an array of cleaned names and returns one embedding per name.
Encoder = Callable[[], Callable[[np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class TableEncoder:
    """An encoder that runs as its own Spark job: ``embed`` adds an ``embedding`` for each ``clean_name``."""

    embed: Callable[[DataFrame], DataFrame]


# Either a table with one ``embedding`` per ``raw_name``, as returned by ``get_latest_valid_vectors``, or an encoder.
VectorSource = DataFrame | Encoder | TableEncoder

STORED_DIMENSIONS = 64
TRIGRAM_DIMENSIONS = 128
TRIGRAM_ENCODER = TableEncoder(lambda names: _embed_trigrams(names, "clean_name"))


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row of a matrix in double precision. Zero rows stay zero."""
    matrix = matrix.astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def embed_names(
    df: DataFrame, column: str, encoder: Encoder | TableEncoder | None = None
) -> DataFrame:
    """Add an ``embedding`` of each row's cleaned name, using character trigrams unless an encoder is given.

    With an encoder, cleaned names are deduplicated so that each is encoded only once. This reads ``df`` twice.
    """
    if encoder is None:
        return _embed_trigrams(df, clean_name(quoted(column)))
    df, join_key = df.drop("embedding"), unique_column_name(df, "clean_name")
    cleaned = df.withColumn(join_key, expr(clean_name(quoted(column))))
    vectors = encode_clean_names(
        cleaned.selectExpr(f"{join_key} AS clean_name").distinct(), encoder
    )
    embedded = lookup_join(
        cleaned,
        vectors.selectExpr(f"clean_name AS {join_key}", "embedding"),
        [join_key],
    )
    return embedded.select(*map(quoted, df.columns), "embedding")


def encode_clean_names(
    clean_names: DataFrame, encoder: Encoder | TableEncoder
) -> DataFrame:
    """Add an ``embedding`` for each ``clean_name``, repartitioning so that even small inputs use all cores."""
    clean_names = spread(clean_names, "clean_name")
    if isinstance(encoder, TableEncoder):
        return encoder.embed(clean_names)

    @arrow_udf(ArrayType(FloatType()))
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder()
        for names in batches:
            matrix = np.asarray(
                encode(names.to_numpy(zero_copy_only=False)), np.float32
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(names) + 1) * matrix.shape[1], matrix.ravel()
            )

    return clean_names.withColumn("embedding", embed("clean_name"))


def _embed_trigrams(df: DataFrame, clean_name_expr: str) -> DataFrame:
    """Embed names as L2-normalized hashed character trigram counts. These need no weights and capture spelling only."""
    padded = f"array_remove(array(' ' || {clean_name_expr} || ' '), '  ')"
    trigrams = expr(
        f"flatten(transform({padded}, padded -> {character_ngrams('padded', 3)}))"
    )
    hashing_tf = HashingTF(
        numFeatures=TRIGRAM_DIMENSIONS, inputCol="trigrams", outputCol="trigram_counts"
    )
    normalizer = Normalizer(inputCol="trigram_counts", outputCol="trigram_vector")
    encoded = normalizer.transform(
        hashing_tf.transform(df.withColumn("trigrams", trigrams))
    )
    embedded = encoded.withColumn(
        "embedding", vector_to_array(col("trigram_vector"), "float32")
    )
    return embedded.drop("trigrams", "trigram_counts", "trigram_vector")


def get_latest_valid_vectors(
    name_vectors: DataFrame, dimensions: int = STORED_DIMENSIONS
) -> DataFrame:
    """Return the latest vector per ``raw_name`` that has the expected dimensions and only finite values."""
    # ``array_contains`` returns null instead of false if the array contains a null, so those vectors are dropped too.
    is_finite = """NOT array_contains(embedding, float('NaN'))
        AND array_max(embedding) < float('inf') AND array_min(embedding) > float('-inf')"""
    return (
        name_vectors.filter(f"size(embedding) = {dimensions} AND {is_finite}")
        .groupBy("raw_name")
        .agg(
            *aliased_columns(
                vector_id="max(vector_id)", embedding="max_by(embedding, vector_id)"
            )
        )
    )


def l2_normalize(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Add a vector's ``norm`` and its ``unit_vector``, in double precision. Zero vectors stay zero."""
    vector = quoted(column)
    with_norm = df.withColumn(
        "norm",
        expr(f"sqrt(aggregate({vector}, 0D, (total, x) -> total + double(x) * x))"),
    )
    return with_norm.withColumn(
        "unit_vector", expr(f"transform({vector}, x -> IF(norm = 0, 0D, x / norm))")
    )


def with_vectors(
    df: DataFrame, column: str, vectors: VectorSource | None = None
) -> DataFrame:
    """Add the ``embedding`` of a raw name column. If ``vectors`` is a table, names missing from it are dropped."""
    if isinstance(vectors, DataFrame):
        return df.join(
            vectors.selectExpr(f"raw_name AS {quoted(column)}", "embedding"), column
        )
    return embed_names(spread(df, column), column, vectors)
