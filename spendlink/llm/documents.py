"""Conventions and helpers shared by all corpus operators.

* A documents table has an integer ``doc_id`` and a ``text``. Either may be null; a null text is treated as empty.
* A document is identified by its id and text. Rows that match on both are the same document and get the same result.
  Rows with the same id, or a null id, but different text are different documents.
* Unless an operator says otherwise, a word is a run of characters other than the space and U+0009 to U+000D.
* Other columns never affect a result, regardless of their names. Operators that return whole rows pass them through
  and overwrite only those whose names collide with an output column.
* An empty input produces an empty result with the usual schema.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from spendlink.functions.expressions import quoted, unique_column_name
from spendlink.operators.joins import sparse_lookup_join

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}

# Join and sort key for documents. Null struct fields compare as equal, so joins on this key are null-safe.
DOCUMENT_KEY = "named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64(text))"


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``folder`` using its schema in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        f"{str(folder).rstrip('/')}/{table}.parquet"
    )


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def bind_variable(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``body`` with ``name`` bound to ``value``.

    The optimizer may inline a column's expression into a lambda, where it is evaluated once per element. A value
    bound this way is evaluated once per row.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def join_results(
    df: DataFrame, key: str, results: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, str]:
    """Left join ``results`` to a materialized ``df`` as a struct column, and return the DataFrame and that column's name.

    ``key`` is a SQL expression over ``df`` that joins to the first column of ``results``, which must be unique. The
    struct holds the given ``columns`` of ``results`` and is null for unmatched rows.
    """
    key_column = unique_column_name(df, "key")
    result_column = unique_column_name(df, "found")
    lookup_df = results.select(
        col(results.columns[0]).alias(key_column), struct(*columns).alias(result_column)
    )
    joined = sparse_lookup_join(
        df.withColumn(key_column, expr(key)), lookup_df, [key_column]
    )
    return joined.select(*map(quoted, df.columns), result_column), result_column


def exclude_by_key(
    docs: DataFrame, excluded: DataFrame, key: str = DOCUMENT_KEY
) -> DataFrame:
    """Anti join ``docs`` on the ``key`` expression against the single-column DataFrame ``excluded``."""
    column = unique_column_name(docs, "key")
    return sparse_lookup_join(
        docs.withColumn(column, expr(key)),
        excluded.toDF(column).distinct(),
        [column],
        "anti",
    ).drop(column)
