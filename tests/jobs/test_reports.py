import csv

import pytest

from staylens.definitions import load_sql_definition
from staylens.errors import InvalidArgumentError, MissingColumnsError
from staylens.jobs.reports import REPORTS, run_all_reports
from staylens.sources.schemas import TABLE_SCHEMAS
from tests.comparing import open_tables
from tests.tables import write_tables


def expected_row_counts(folder: str) -> dict[str, int]:
    with open_tables(folder) as conn:
        return {
            job.__name__: len(conn.sql(load_sql_definition(job)).fetchall())
            for job in REPORTS
        }


def test_rerun_completes_unfinished_reports(spark, odd_folder, tmp_path):
    run_all_reports(
        spark, odd_folder, str(tmp_path), reports=("city_names", "city_count")
    )
    completed_files = sorted(tmp_path.glob("city_*/*"))
    (tmp_path / "city_avg_price").mkdir()
    (tmp_path / "city_avg_price" / "part-0.csv").write_text(
        "city\ncut off by a made-up stop"
    )

    counts = dict(run_all_reports(spark, odd_folder, str(tmp_path)).collect())
    assert counts == expected_row_counts(odd_folder)
    assert all(file.exists() for file in completed_files)
    for report, row_count in counts.items():
        (file,) = (tmp_path / report).glob("*.csv")
        with file.open(newline="", encoding="utf-8") as lines:
            assert len(list(csv.reader(lines))) == row_count + 1


def test_reports_on_empty_tables(spark, tmp_path):
    folder = write_tables(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, []))
    assert dict(run_all_reports(spark, folder).collect()) == expected_row_counts(folder)


def test_missing_column_or_unknown_report_raises_before_writing(spark, tmp_path):
    (tmp_path / "listings.tsv").write_text("city\nAlpha\n")
    output = tmp_path / "out"
    with pytest.raises(MissingColumnsError, match="price"):
        run_all_reports(
            spark, tmp_path, str(output), reports=("city_count", "city_avg_price")
        )
    with pytest.raises(InvalidArgumentError, match="city_weather"):
        run_all_reports(spark, tmp_path, str(output), reports=("city_weather",))
    assert not output.exists()
