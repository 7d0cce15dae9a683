"""Test delimited text sources and sinks using synthetic malformed lines and edge-case values."""

import gzip
from itertools import groupby

import pytest

from staylens.errors import MalformedInputError, MissingColumnsError, MissingInputError
from staylens.jobs.ingest.files import (
    file_load_audit,
    load_delivery,
    scan_calendar,
    scan_listings,
)
from staylens.jobs.markets.cities import city_avg_price
from staylens.jobs.quality.profiles import column_distinct_counts
from staylens.jobs.reports import REPORTS
from staylens.sources import sinks
from staylens.sources.inputs import Inputs
from tests.comparing import assert_matches_definition, assert_same_rows
from tests.tables import edge_case_tables

EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    '"open',
    " padded ",
    "back\\",
    "two\nlines",
    "a\r\nb",
    "\t",
    "",
]


@pytest.fixture(scope="module")
def delivered_folder(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("delivered files")
    for name, lines in groupby(
        edge_case_tables()["file_lines"], key=lambda line: line["file_name"]
    ):
        (input_dir / name).write_text(
            "".join(line["line_text"] + "\n" for line in lines), "utf-8"
        )
    return str(input_dir)


@pytest.mark.parametrize("job", [scan_listings, scan_calendar])
def test_file_scan_matches_file_lines_table(spark, delivered_folder, odd_folder, job):
    assert_matches_definition(job(spark, delivered_folder), job, odd_folder)


def test_load_preserves_extra_columns_and_quarantines_malformed_lines(
    spark, odd_folder, tmp_path
):
    output = str(tmp_path / "loaded")
    assert_matches_definition(
        scan_listings(spark, odd_folder, output), scan_listings, odd_folder
    )
    dtypes = dict(spark.read.parquet(f"{output}/listings.parquet").dtypes)
    assert (dtypes["price"], dtypes["export note"]) == ("decimal(12,2)", "string")
    quarantine = spark.read.parquet(f"{output}/quarantine").select(
        "file_name", "reason"
    )
    expected = [
        (f"listings_{n}.tsv", reason) for n in range(3) for reason in ("short", "long")
    ]
    assert_same_rows(quarantine, expected)
    assert city_avg_price(spark, output).count() > 1


def test_strict_audit_fails_before_writing(spark, odd_folder, tmp_path):
    with pytest.raises(MalformedInputError, match="listings_0.tsv, is too short"):
        file_load_audit(spark, odd_folder, str(tmp_path / "audit"), strict=True)
    assert not (tmp_path / "audit").exists()


def test_row_order_is_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "listings_a.tsv").write_text(
        "id\tname\n" + "".join(f"{n}\ta\n" for n in range(50))
    )
    second_file_body = "".join(f"b\t{n}\r\n" for n in range(50, 900))
    (tmp_path / "listings_b.csv").write_text(
        "\ufeffname\tid\r\n" + second_file_body, "utf-8"
    )
    (tmp_path / "listings_c.tsv.gz").write_bytes(gzip.compress(b"id\n900"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    rows = Inputs(session, str(tmp_path)).typed("listings").orderBy("row_pos").collect()
    assert [row.id for row in rows] == list(range(901))
    assert [row.name for row in rows] == ["a"] * 50 + ["b"] * 850 + [""]


def test_no_rows_are_lost_when_file_splits_change_before_action(spark, tmp_path):
    for name, header in (("listings_1.tsv", "id"), ("calendar_1.tsv", "listing_id")):
        (tmp_path / name).write_text(
            "\n".join([header, *map(str, range(3000)), "a\tb"])
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "4")
    calendar = scan_calendar(session, tmp_path)
    listings = Inputs(session, str(tmp_path)).typed("listings")
    malformed = Inputs(session, str(tmp_path)).delivery().malformed()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "6")
    assert sorted(row.listing_id for row in calendar.collect()) == list(range(3000))
    assert [row.id for row in listings.orderBy("row_pos").collect()] == list(
        range(3000)
    )
    assert [row.line_id for row in malformed.collect()] == [3002, 3002]


def test_calendar_is_read_in_single_scan_without_shuffle(
    spark, delivered_folder, as_if_large
):
    plan = (
        scan_calendar(spark, delivered_folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == 1 and "partitioning" not in plan


def test_reports_match_for_raw_files_and_loaded_tables(spark, odd_folder, tmp_path):
    raw_dir = tmp_path / "files"
    raw_dir.mkdir()
    for table_name in ("listings", "reviews", "calendar", "neighborhood_test"):
        rows = edge_case_tables()[table_name]
        columns = [name for name in rows[0] if name not in ("name", "beds", "comments")]
        lines = [columns, *([str(row.get(name)) for name in columns] for row in rows)]
        name = table_name.replace("neighborhood_test", "labels")
        (raw_dir / f"{name}_1.tsv").write_text(
            "\n".join(map("\t".join, lines)), "utf-8"
        )
    load_delivery(spark, raw_dir, str(tmp_path / "loaded"))
    path_overrides = {"boundaries": f"{odd_folder}/boundaries.parquet"}
    raw, loaded = (
        Inputs(spark, str(tmp_path / name), path_overrides)
        for name in ("files", "loaded")
    )
    for report in REPORTS:
        assert_same_rows(report(spark, loaded), report(spark, raw))


def test_arbitrary_columns_are_profiled(spark, tmp_path):
    lines = ["city\tthe `odd`.one\tprice", " A\tx\t$1,000", "A\t\t1000", "A\tx\t1000.0"]
    (tmp_path / "listings.tsv").write_text("\n".join(lines))
    expected = [("city", 1), ("the `odd`.one", 2), ("price", 2)]
    assert_same_rows(column_distinct_counts(spark, tmp_path), expected)


def test_errors_identify_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / "listings.tsv").write_text("city\nAlpha\n")
    (tmp_path / "calendar_updates.tsv").write_text("listing_id\n1\n")
    with pytest.raises(MissingColumnsError, match="price"):
        city_avg_price(spark, tmp_path)
    with pytest.raises(MissingInputError, match="calendar"):
        Inputs(spark, str(tmp_path)).raw("calendar")


@pytest.mark.parametrize("separator", [sinks.COMMA, sinks.TAB])
def test_delimited_text_round_trip(spark, tmp_path, separator):
    df = spark.createDataFrame(enumerate(EDGE_CASE_TEXTS), "n int, text string")
    sinks.write_text(df, str(tmp_path / "out"), separator)
    assert_same_rows(
        sinks.read_text(spark, str(tmp_path / "out"), df.schema, separator), df
    )


def test_round_trip_preserves_single_column_null_row(spark, tmp_path):
    sinks.write_text(spark.sql("SELECT double(NULL) AS figure"), str(tmp_path / "out"))
    assert_same_rows(
        sinks.read_text(spark, str(tmp_path / "out"), "figure double"), [(None,)]
    )
