"""Preprocess raw documents into a packing plan for training sequences.

Each stage consumes the previous stage's output. Results are materialized in the shared checkpoint
directory, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from staylens.llm.jobs import WORD_TOKENIZER, load_abusive_terms, read_table
from staylens.llm.language import filter_known_languages, train_language_model
from staylens.llm.near_duplicates import drop_near_duplicates
from staylens.llm.packing import pack_sequences
from staylens.llm.quality import filter_by_quality
from staylens.llm.repeats import deduplicate_substrings
from staylens.llm.running import materialize
from staylens.llm.tokenizing import count_tokens


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts.

    If ``sf_dir`` has a ``labels`` table, additional abusive terms are learned from it.
    """
    return filter_by_quality(docs, learned=load_abusive_terms(docs, sf_dir))


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Unlabelled documents are classified too. If no document has a label, only texts that contain
    no letters are dropped.
    """
    return filter_known_languages(docs, train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the lowest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more and drop any documents left empty."""
    return deduplicate_substrings(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens plus an EOS token into sequences, one output row per chunk."""
    return pack_sequences(count_tokens(docs, WORD_TOKENIZER))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_languages),
    ("near_duplicates", drop_copies),
    ("repeated_passages", cut_repeats),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
