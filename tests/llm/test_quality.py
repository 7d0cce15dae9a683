import re
from collections import Counter

import pytest

from staylens.errors import InvalidArgumentError
from staylens.llm.quality import (
    failed_rules,
    filter_by_quality,
    passes_policy,
    compute_quality_metrics,
    rule_ablation,
)
from tests.llm.corpora import (
    row_multiset,
    make_documents,
    edge_case_rows,
    generate_text,
)

CLEAN_TEXT = generate_text("clean", 200)
# Synthetic texts, each built to fail one quality rule.
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text("short", 49),
    "repeated_phrases": CLEAN_TEXT + " buy it now" * 70,
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": CLEAN_TEXT.replace("\n", " ") + "\nHome" * 9,
    "word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(str(n * 7919) for n in range(100)),
    "shouting": CLEAN_TEXT.upper(),
    "abusive": CLEAN_TEXT + " Idiot! You worthless clown.",
}


def reference_metrics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a\n\n \n \na\na \na\r\n",
        *FAILING_TEXT_BY_RULE.values(),
    ]
    rows = [
        *enumerate(texts),
        *((n, generate_text(n, n, "a b")) for n in range(80)),
        *edge_case_rows(),
    ]
    metrics_df = compute_quality_metrics(make_documents(spark, rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert row_multiset(metrics_df) == Counter(
        (doc_id, *reference_metrics(text or "")) for doc_id, text in rows
    )


def test_each_rule_sets_its_own_bit(spark):
    rows = list(
        enumerate(
            [
                CLEAN_TEXT,
                generate_text("enough", 50),
                None,
                *FAILING_TEXT_BY_RULE.values(),
            ]
        )
    )
    result_df = (
        compute_quality_metrics(make_documents(spark, rows))
        .orderBy("doc_id")
        .select(failed_rules())
    )
    expected = [[], [], ["too_short"], *([rule] for rule in FAILING_TEXT_BY_RULE)]
    assert [rules for (rules,) in result_df.collect()] == expected


def test_policies_and_ablations_are_computed_from_stored_bitmask(spark):
    short_bit, symbols_bit, abusive_bit = 1, 4, 128
    rows = [
        (0, 100),
        (short_bit, 10),
        (symbols_bit, 200),
        (short_bit | symbols_bit, 20),
        (abusive_bit, 400),
    ]
    metrics_df = spark.createDataFrame(rows, "failed bigint, n_words bigint")
    assert [
        metrics_df.filter(passes_policy(version)).count()
        for version in ("v1", "v2", "v3")
    ] == [3, 2, 1]

    ablation = {row[:2]: row[2:] for row in rule_ablation(metrics_df).collect()}
    assert ablation["v2", "symbols"] == (True, 2, 2, 3, 700)
    assert ablation["v2", "abusive"] == (False, 1, 2, 1, 100)
    assert rule_ablation(metrics_df.limit(0)).count() == 0
    with pytest.raises(InvalidArgumentError):
        passes_policy("v0")


def test_filter_preserves_columns_and_computes_metrics_once_without_python_udfs(spark):
    docs_df = make_documents(
        spark,
        [
            (1, CLEAN_TEXT),
            (1, CLEAN_TEXT),
            (None, CLEAN_TEXT),
            (2, None),
            (3, "few words"),
        ],
    )
    filtered_df = filter_by_quality(docs_df)
    assert row_multiset(filtered_df) == row_multiset(
        docs_df.filter(docs_df.text == CLEAN_TEXT)
    )
    assert filtered_df.columns == docs_df.columns

    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("xxhash64") == plan.count("array_remove") == 1
    assert not re.search(
        "Python|Arrow|Exchange", plan.replace("applySchemaToPythonRDD", "")
    )
    assert filter_by_quality(make_documents(spark, [])).count() == 0
