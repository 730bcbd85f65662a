"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's full output.

Every stage except the last preserves its input columns. See ``spendlink.llm.documents`` for how nulls, duplicate
rows, extra columns and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spendlink.functions.expressions import unique_column_name
from spendlink.llm.batches import use_small_batches
from spendlink.llm.decontamination import drop_contaminated
from spendlink.llm.documents import read_corpus_table
from spendlink.llm.host_rules import filter_by_host_rules
from spendlink.llm.jaccard_join import drop_near_duplicates
from spendlink.llm.line_dedup import remove_repeated_runs
from spendlink.llm.queries import packing_layout
from spendlink.sources.checkpoints import scratch_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the document-level or source-level quality rules, including null and blank texts."""
    use_small_batches(spark)
    return filter_by_host_rules(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, update ``n_chars``, and drop documents that become blank as a result."""
    removed_col = unique_column_name(docs, "removed_lines")
    deduped_df = remove_repeated_runs(docs, count_as=removed_col).filter(
        rf"{removed_col} = 0 OR text RLIKE '\\S'"
    )
    return deduped_df.withColumn(
        "n_chars", expr(f"IF({removed_col} = 0, n_chars, length(text))")
    ).drop(removed_col)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard 0.8 on five-word shingles). Blank texts are all kept."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``. Blank texts are all kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2,048-token sequences. A null or empty text counts as a single EOS token."""
    use_small_batches(spark)
    return packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
