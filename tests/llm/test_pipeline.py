import pytest

import corpus_pipeline
from staylens.llm import jobs
from staylens.llm.__main__ import main
from tests.comparing import assert_matches_definition
from tests.llm.corpora import (
    SYNTHETIC_TOXIC_PHRASE,
    make_documents,
    mutate_text,
    labelled_corpus,
    generate_text,
    table,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text("passage", 60)
    texts = {n: generate_text(n, 200) for n in range(30)}
    texts |= {
        None: generate_text("nameless", 30_000),
        40: None,
        41: "too short",
        42: generate_text("foreign", 200, "qu ix oz wy ph th"),
        43: mutate_text(texts[0], 0, 2),
        44: texts[1],
        45: f"{generate_text(45, 150)}<{passage}",
        46: f"{passage}>{generate_text(46, 150)}",
    }
    rows = [
        (n, text, None if n in (5, 42) else "aa", None, None)
        for n, text in texts.items()
    ]
    docs_df = table(spark, rows + rows[:3], DOCUMENTS_SCHEMA)
    input_dtypes, stage_outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = docs_df.collect()

    dropped_ids = [
        texts.keys() - {row.doc_id for row in output}
        for output in stage_outputs.values()
    ]
    assert dropped_ids == [{40, 41}, {40, 41, 42}, *[{40, 41, 42, 43, 44}] * 3]
    modified_texts = {
        n: text
        for n, text, *_ in stage_outputs["repeated_passages"]
        if text != texts[n]
    }
    assert modified_texts == {
        45: f"{generate_text(45, 150)}<",
        46: f">{generate_text(46, 150)}",
    }


def test_quality_stage_learns_from_labels_in_input_folder(spark, tmp_path):
    rows, labels = labelled_corpus()
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    unlabelled_rows = [
        (500, generate_text(500, 80)),
        (501, f"{generate_text(501, 80)} {SYNTHETIC_TOXIC_PHRASE}"),
    ]
    filtered_df = corpus_pipeline.filter_quality(
        spark, make_documents(spark, rows + unlabelled_rows), str(tmp_path)
    )
    non_toxic_ids = [n for n, toxic in labels if not toxic]
    assert {row.doc_id for row in filtered_df.collect()} == {*non_toxic_ids, 500}


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_cli_writes_outputs_and_rejects_existing_output_folder(spark, tmp_path):
    docs_df = table(spark, [(1, "too short", None, None, None)], DOCUMENTS_SCHEMA)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    argv = [
        "quality_verdicts",
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]
    main(argv)
    assert spark.read.parquet(str(tmp_path / "out/result")).first().base_failed
    assert spark.read.parquet(str(tmp_path / "out/files/ablation")).count() == 4 * 9
    with pytest.raises(SystemExit):
        main(argv)


@pytest.mark.parametrize(
    "job", [jobs.quality_verdicts, jobs.archived_pages, jobs.near_duplicate_components]
)
def test_job_matches_sql_definition(spark, sample_folder, job):
    assert_matches_definition(job(spark, sample_folder), job, sample_folder)
