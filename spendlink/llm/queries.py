"""Predefined corpus queries over a folder of tables, with DuckDB reference SQL for some of them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spendlink.llm.batches import use_small_batches
from spendlink.llm.decontamination import UNSPACED_SCRIPT_RANGES, find_benchmark_items
from spendlink.llm.documents import read_corpus_table, get_tokenizer_path
from spendlink.llm.fill_in_middle import fill_in_middle, restored_text
from spendlink.llm.host_rules import apply_host_rules
from spendlink.llm.jaccard_join import near_duplicate_components
from spendlink.llm.license_scan import scan_licenses
from spendlink.llm.line_dedup import remove_repeated_runs
from spendlink.llm.merkle_manifest import build_manifest
from spendlink.llm.packing import tokenize_into_chunks, pack_chunks
from spendlink.llm.parity_sketches import SimilarityConfig
from spendlink.llm.quality_classifier import classify_quality
from spendlink.llm.token_counts import count_tokens
from spendlink.llm.token_store import read_tokens, write_tokens
from spendlink.llm.url_lists import ENTRY_SCHEMA, evaluate_captures
from spendlink.llm.warc import PAGE_ID_FIELD, read_warc, resolve_revisits, write_warc
from spendlink.sources.checkpoints import checkpoint, make_scratch_path

_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 <=> 1"


def _table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    use_small_batches(spark)
    return read_corpus_table(spark, folder, table_name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and read back each record's payload size, digest and revisit target."""
    warc_path = make_scratch_path(spark, "archives")
    write_warc(_table(spark, folder, "pages"), warc_path, datetime.now(UTC))
    records = read_warc(spark, warc_path).selectExpr(
        "record_type",
        "record_id",
        "refers_to_id",
        f"bigint(headers['{PAGE_ID_FIELD.lower()}']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    return resolve_revisits(
        checkpoint(records), ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "IF(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of three lines or fifty words from each document."""
    return remove_repeated_runs(
        _table(spark, folder, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. Labels for a third of the ids are ``held_out`` for model evaluation."""
    train_labels = _table(spark, folder, "labels").filter(f"NOT ({_HOLDOUT_CONDITION})")
    docs = _table(spark, folder, "documents")
    scored = classify_quality(
        docs, train_labels.selectExpr("doc_id", "quality AS label")
    )
    return scored.selectExpr(
        "doc_id", f"{_HOLDOUT_CONDITION} AS held_out", "score", "predicted", "log_odds"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return packing_layout(_table(spark, folder, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents using the 50k byte-level vocabulary, replacing each chunk's token ids with a checksum."""
    chunks = tokenize_into_chunks(docs, get_tokenizer_path("byte_bpe_50k.json"))
    return pack_chunks(
        chunks.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose three-word shingles have Jaccard similarity of at least 0.9."""
    return near_duplicate_components(
        _table(spark, folder, "documents"), SimilarityConfig(3, 0.9)
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document with the 32k SentencePiece vocabulary and flag documents over 4,096 tokens."""
    return count_tokens(
        _table(spark, folder, "documents"), get_tokenizer_path("piece_bpe_32k.model")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document passes the quality rules, using its source as the host."""
    return apply_host_rules(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return contaminated documents paired with the benchmark items they contain."""
    return find_benchmark_items(
        *(
            _table(spark, folder, table_name)
            for table_name in ("documents", "benchmark")
        )
    )


def listed_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each URL in ``captures`` was blocked by ``url_lists`` at fetch time."""
    entries = spark.read.schema(ENTRY_SCHEMA).parquet(f"{folder}/url_lists.parquet")
    return evaluate_captures(spark.read.parquet(f"{folder}/captures.parquet"), entries)


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find license texts and notices in documents and return the coverage and span of each match."""
    return scan_licenses(_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write token ids to a compressed store and read back each document's offset, token count and checksum."""
    store_path = make_scratch_path(spark, "tokens")
    write_tokens(
        _table(spark, folder, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
        store_path,
    )
    return read_tokens(spark, store_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of each document's hashes and inclusion proof, with one Merkle tree per language."""
    return build_manifest(_table(spark, folder, "documents"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle layout, with digests of the transformed and restored text."""
    return fill_in_middle(
        _table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "* EXCEPT (text)",
        "sha2(text, 256) AS output_sha256",
        f"sha2({restored_text()}, 256) AS restored_sha256",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
), marked AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM last_id AS revisits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       IF(revisits, 'revisit', 'response') AS record_type, IF(revisits, last_id, NULL) AS refers_to
FROM marked
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n_shingles + y.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_LEAKS_SQL = rf"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        regexp_replace(lower(text), '[{UNSPACED_SCRIPT_RANGES}]', ' \0 ', 'g'), '[\p{{L}}\p{{M}}\p{{N}}]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS texts(is_item, id, text)
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM split WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT is_item, id,
        unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS shingle
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 5)
), items AS (
    SELECT id AS item_id, shingle, (count(*) OVER (PARTITION BY id))::INT AS item_shingles FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, item_shingles, count(*)::INT AS shared_shingles, count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle) WHERE NOT is_item
GROUP BY id, item_id, item_shingles HAVING 10 * count(*) >= 8 * item_shingles
"""

INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
           [('0x' || sha256(concat('1:', doc_id))[k:k + 7])::BIGINT FOR k IN [1, 9, 17, 25]] AS h,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           '<P>' || whole[:low] AS p, '<M>' || whole[low + 1:high] AS m, '<S>' || whole[high + 1:] AS s
    FROM documents
)
SELECT doc_id, n, form, IF(form = 'plain', NULL, low) AS prefix_chars,
       IF(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM drawn
"""
