"""Jobs that run each corpus operator on a full source table with production settings.

The source directory contains ``documents.parquet``, ``pages.parquet``, ``embeddings.parquet`` and
optionally ``labels.parquet``. Jobs with large outputs return one row of counts and digests per
document, so that runs can be audited and compared. Jobs that write files use a scratch directory
unless ``output`` specifies a new path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.byte_pairs import decode_ids, encode_texts, load_ranks
from staylens.llm.labelled_pages import generate_labelled_pages
from staylens.llm.language import identify_languages, train_language_model
from staylens.llm.lexicon import learn_abusive_terms
from staylens.llm.main_text import extract_main_text, train_block_classifier
from staylens.llm.near_duplicates import find_near_duplicate_groups
from staylens.llm.neighbours import build_index, search
from staylens.llm.packing import pack_sequences
from staylens.llm.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    passes_policy,
    compute_quality_metrics,
    rule_ablation,
)
from staylens.llm.repeats import remove_duplicate_spans
from staylens.llm.token_store import read_token_store, write_token_store
from staylens.llm.tokenizing import count_tokens
from staylens.llm.warc import read_archives, resolve_revisits, write_archives
from staylens.plans.staging import scratch_path
from staylens.sources import filesystem, sinks

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 1


def stored_tokens(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer: str = WORD_TOKENIZER,
) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    store_path = output or scratch_path(spark, "tokens")
    write_token_store(
        read_table(spark, source, "documents"), store_path, tokenizer, END_ID
    )
    tokens = read_token_store(spark, store_path)
    return tokens.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def packed_sequences(
    spark: SparkSession, source: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Pack the tokenized documents into training sequences and return each chunk's position."""
    return pack_sequences(
        count_tokens(read_table(spark, source, "documents"), tokenizer)
    )


def page_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    tree = train_block_classifier(generate_labelled_pages(spark))
    return extract_main_text(read_table(spark, source, "pages"), tree)


def quality_verdicts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    version: str = CURRENT_POLICY,
) -> DataFrame:
    """Write the ``ledger`` and ``ablation`` tables and check each document against a quality policy."""
    sinks.require_new_path(spark, output)
    output_dir = output or scratch_path(spark, "quality")
    documents = read_table(spark, source, "documents")
    metrics = compute_quality_metrics(
        documents, learned=load_abusive_terms(documents, source)
    )
    stored_metrics = sinks.write_table(metrics, f"{output_dir}/ledger")
    sinks.write_table(rule_ablation(stored_metrics), f"{output_dir}/ablation")
    return stored_metrics.select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        (~passes_policy(BASE_POLICY)).alias("base_failed"),
        (passes_policy(BASE_POLICY) & passes_policy(version)).alias("kept"),
        "failed",
    )


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files and read back each record's metadata."""
    output_dir = output or scratch_path(spark, "archives")
    write_archives(read_table(spark, source, "pages"), output_dir)
    records = resolve_revisits(
        read_archives(spark, output_dir, with_payload=False, strict=True)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(
    spark: SparkSession, source: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each id divisible by ``every``."""
    embeddings = read_table(spark, source, "embeddings")
    return search(
        embeddings.filter(F.col("vec_id") % every == 0), build_index(embeddings), k
    )


def byte_pair_round_trip(
    spark: SparkSession, source: str, ranks: str = BYTE_RANKS
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded bytes."""
    vocabulary = load_ranks(ranks)
    encoded = encode_texts(read_table(spark, source, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Assign every document to its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, source, "documents"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's duplicate span statistics and a digest of its deduplicated text."""
    return remove_duplicate_spans(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% ``held_out`` split."""
    documents = read_table(spark, source, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def load_abusive_terms(documents: DataFrame, source: str) -> list[str]:
    """Learn abusive terms from the labelled documents, or return [] if there is no labels table."""
    spark = documents.sparkSession
    if not filesystem.exists(spark, f"{source}/labels.parquet"):
        return []
    return learn_abusive_terms(documents, read_table(spark, source, "labels"))


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(filesystem.literal(f"{source}/{name}.parquet"))


JOBS = {
    job.__name__: job
    for job in (
        archived_pages,
        page_articles,
        quality_verdicts,
        predicted_languages,
        near_duplicate_components,
        repeated_passages,
        nearest_embeddings,
        byte_pair_round_trip,
        stored_tokens,
        packed_sequences,
    )
}
