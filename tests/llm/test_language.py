import zlib

import numpy as np
import pytest

from staylens.errors import InvalidArgumentError
from staylens.llm.jobs import predicted_languages
from staylens.llm.language import (
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from tests.llm.corpora import row_multiset, make_documents, generate_text, table

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages. The last is written in two scripts.
SYLLABLES = {
    "aa": ["ka lo mi ne su ta ri po"],
    "bb": ["ka sch ung ne ver ei ß ta"],
    "cc": ["dra vo sti ne ku ža", "дра во сти не ку жа"],
}


def make_labelled_rows(rows_per_language: int) -> list[tuple]:
    return [
        (
            3 * n + lang_index,
            generate_text((lang, n), 5 + 7 * n % 150, scripts[n % len(scripts)]),
            lang,
        )
        for n in range(rows_per_language)
        for lang_index, (lang, scripts) in enumerate(SYLLABLES.items())
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "dd"),
        (1, "12 34", "dd"),
        (2, generate_text(0, 50), None),
    ]
    return train_language_model(
        table(spark, make_labelled_rows(60) + invalid_rows, LABELLED_SCHEMA), 2, 40
    )


def test_learns_separate_centroid_for_each_script(model):
    assert model.languages == ["aa", "aa", "bb", "bb", "cc", "cc"]
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-3)
    assert model.centroids[:, 4] @ model.centroids[:, 5] < 0.1


def test_rejects_unknown_languages_and_accepts_known_at_any_length(spark, model):
    (syllables,) = SYLLABLES["aa"]
    known = [
        "kalomi",
        generate_text(1, 8, syllables).upper(),
        generate_text(2, 50_000, syllables),
    ]
    unknown = [generate_text(3, 100, "qu ix oz wy ph ka"), "日本語のような文です" * 9]
    non_alphabetic = [None, "", "12 + 3 = 15 🙂"]
    docs_df = make_documents(spark, list(enumerate(known + unknown + non_alphabetic)))
    predictions = identify_languages(docs_df, model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.rejected) for row in predictions[:3]] == [
        ("aa", False)
    ] * 3
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in predictions[3:5])
    assert [row[1:] for row in predictions[5:]] == [("und", 0.0, True)] * 3
    assert all(0 <= row.score <= 1 for row in predictions)


def test_filter_preserves_all_columns(spark, model):
    text = generate_text(4, 80, SYLLABLES["bb"][0])
    valid_rows = [(1, text), (1, text), (None, text)]
    result_df = filter_known_languages(
        make_documents(spark, [*valid_rows, (2, None), (3, "xyzzy " * 50)]), model
    )
    assert row_multiset(result_df) == row_multiset(make_documents(spark, valid_rows))


def test_rejects_only_non_alphabetic_texts_without_labels(spark):
    docs_df = table(spark, [(1, "some words", None), (2, "1", None)], LABELLED_SCHEMA)
    model = train_language_model(docs_df)
    predictions = identify_languages(docs_df, model).orderBy("doc_id").collect()
    assert predictions == [(1, "und", 0.0, False), (2, "und", 0.0, True)]
    assert identify_languages(docs_df.limit(0), model).count() == 0


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(InvalidArgumentError):
        train_language_model(
            table(spark, make_labelled_rows(2), LABELLED_SCHEMA), max_languages=2
        )


def test_predicts_held_out_documents_without_label_leakage(spark, tmp_path):
    rows = make_labelled_rows(60)
    held_out = {n for n, _, _ in rows if zlib.crc32(str(n).encode()) % 4 == 2}
    mislabelled_rows = [
        (n, text, "leaked" if n in held_out else lang) for n, text, lang in rows
    ]
    table(spark, mislabelled_rows, LABELLED_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = predicted_languages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row[:3] for row in predictions] == [
        (n, n in held_out, lang) for n, _, lang in rows
    ]
