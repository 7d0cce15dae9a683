"""Term matching and lexicon learning for the quality rules, in Spark SQL.

A hand-written list of abusive terms covers only one language. Learning from documents labelled as
toxic covers every language in the corpus.
"""

import unicodedata
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.errors import InvalidArgumentError
from staylens.llm.running import select_id_and_text
from staylens.plans.staging import scratch_scope, stage

MAX_LABELLED_ROWS = 20_000
MAX_TERMS = 100_000
MIN_TOXIC_TEXTS = 3
MIN_LIFT = 20


def split_words_sql(text_sql: str) -> str:
    """Build a SQL expression that splits text into non-empty words on ASCII whitespace."""
    for char_code in range(9, 14):
        text_sql = f"replace({text_sql}, char({char_code}), ' ')"
    return f"array_remove(split({text_sql}, ' '), '')"


def normalize_terms_sql(words_sql: str) -> str:
    """Build a SQL expression that lowercases words and strips surrounding punctuation."""
    return rf"""transform({words_sql}, word -> lower(btrim(word, '.,;:!?()"\'')))"""


def filter_terms_sql(terms_sql: str, lexicon: Iterable[str]) -> str:
    """Build a SQL expression that keeps the terms found in the lowercased ``lexicon``."""
    lexicon = sorted({term.lower() for term in lexicon})
    if not all(
        term and all(unicodedata.category(c)[0] in "LM" for c in term)
        for term in lexicon
    ):
        raise InvalidArgumentError("a term of abuse must be one word made of letters")
    literals = ", ".join(f"'{term}'" for term in lexicon)
    return f"filter({terms_sql}, term -> term IN ({literals or 'NULL'}))"


def learn_abusive_terms(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    max_terms: int = MAX_TERMS,
) -> list[str]:
    """Return the terms associated with toxic documents, given ``labels`` (``doc_id``, ``toxic``).

    A term must occur in at least ``MIN_TOXIC_TEXTS`` distinct toxic texts and be ``MIN_LIFT`` times
    as likely in toxic as in non-toxic texts, with add-one smoothing of the non-toxic count. Fitting
    uses the untruncated texts of at most ``max_labelled_rows`` labels, sampled by hash. To bound
    the lexicon size, more than ``max_terms`` terms is an error.

    Labels with a null ``doc_id`` or ``toxic``, or with no matching document, are dropped. Null text
    is treated as empty. Duplicate texts count once, as toxic if any copy is labelled toxic. Other
    columns are ignored, and the result is empty unless both classes are present.
    """
    sampled_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "boolean(toxic) AS toxic")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), F.desc("toxic"))
        .limit(max_labelled_rows)
    )
    examples = (
        select_id_and_text(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.expr("any(toxic) AS toxic"))
    )
    class_count_exprs = [
        F.expr("count_if(toxic) AS toxic"),
        F.expr("count_if(NOT toxic) AS harmless"),
    ]
    distinct_terms_sql = (
        f"array_distinct({normalize_terms_sql(split_words_sql('text'))})"
    )
    with scratch_scope(documents.sparkSession):
        examples = stage(examples, "labelled-texts")
        n_toxic, n_non_toxic = examples.agg(*class_count_exprs).first()
        term_rows = (
            examples.selectExpr("toxic", f"explode({distinct_terms_sql}) AS term")
            .groupBy("term")
            .agg(*class_count_exprs)
            .filter(f"toxic >= {MIN_TOXIC_TEXTS}")
            .filter(f"toxic * {n_non_toxic} >= {MIN_LIFT} * (harmless + 1) * {n_toxic}")
            .filter(r"term RLIKE '^[\\p{L}\\p{M}]+\\z'")
            .take(max_terms + 1)
        )
    if len(term_rows) > max_terms:
        raise InvalidArgumentError(
            f"the labels give more than {max_terms} terms of abuse"
        )
    return sorted(row.term for row in term_rows)
