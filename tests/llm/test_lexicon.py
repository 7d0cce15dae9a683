import os
from pathlib import Path

import pytest

from staylens.errors import InvalidArgumentError
from staylens.llm.lexicon import learn_abusive_terms
from staylens.llm.quality import failed_rules, passes_policy, compute_quality_metrics
from tests.llm.corpora import (
    make_documents,
    labelled_corpus,
    edge_case_rows,
    generate_text,
    table,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_learns_only_terms_in_multiple_distinct_toxic_texts(spark):
    rows, labels = labelled_corpus()
    duplicates = [
        (n, "harmlessword " + generate_text("copied", 80)) for n in range(100, 110)
    ]
    edge_case_labels = [
        (None, 1),
        (0, 1),
        (0, 0),
        (1, None),
        (777, 1),
        (9000, 1),
        (9005, 0),
        (9101, 0),
    ]
    labels_df = table(
        spark,
        [*labels, *edge_case_labels, *((n, 1) for n, _ in duplicates)],
        LABELS_SCHEMA,
    )
    docs_df = make_documents(spark, rows + duplicates + edge_case_rows())
    assert learn_abusive_terms(docs_df, labels_df) == ["grümp", "zörk"]
    assert learn_abusive_terms(docs_df, labels_df, max_labelled_rows=2) == []
    with pytest.raises(InvalidArgumentError):
        learn_abusive_terms(docs_df, labels_df, max_terms=1)


@pytest.mark.parametrize("verdicts", [[], [(0, 1), (10, 1), (20, 1)]])
def test_learns_no_terms_without_both_classes(spark, verdicts):
    docs_df = make_documents(spark, labelled_corpus()[0])
    assert learn_abusive_terms(docs_df, table(spark, verdicts, LABELS_SCHEMA)) == []


def test_learned_abuse_rule_requires_multiple_terms_and_min_density(spark):
    # The abusive terms are synthetic.
    cases = [(80, "Zörk! मूर्खक"), (80, "zörk zörk"), (200, "zörk मूर्खक")]
    texts = [f"{generate_text(0, num_words)} {suffix}" for num_words, suffix in cases]
    metrics_df = compute_quality_metrics(
        make_documents(spark, list(enumerate(texts))), learned=["zörk", "मूर्खक"]
    )
    result_df = metrics_df.orderBy("doc_id").select(
        "n_learned_words", "n_learned_terms", failed_rules()
    )
    assert list(map(tuple, result_df.collect())) == [
        (2, 2, ["learned_abuse"]),
        (2, 1, []),
        (2, 2, []),
    ]
    with pytest.raises(InvalidArgumentError):
        compute_quality_metrics(make_documents(spark, []), learned=["it's"])


def test_drops_toxic_and_keeps_non_toxic_held_out_documents(spark):
    folder = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    docs_df, labels_df = (
        spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    learned_terms = learn_abusive_terms(docs_df, labels_df.filter("doc_id % 4 <> 1"))
    metrics_df = compute_quality_metrics(
        docs_df.filter("doc_id % 4 = 1"), learned=learned_terms
    ).join(labels_df, "doc_id")
    evaluated_df = metrics_df.filter(passes_policy("v2")).withColumn(
        "kept", passes_policy("v4").cast("int")
    )
    retention_rates = dict(evaluated_df.groupBy("toxic").avg("kept").collect())
    assert retention_rates[1] < 0.15 and retention_rates[0] > 0.995
