import pytest

from staylens import cli
from staylens.catalog import JOBS

LISTINGS_TSV = """\
id\tname\tcity\troom_type\tprice\tlatitude\tlongitude\tamenities\tbeds\tsquare_feet
1\tAnchor\tAlpha\tTent\t$100.00\t10\t20\t{TV,Wifi}\t1\t
2\tPlain\tBeta\tTent\t$1,100.00\t10\t20\t{}\t2\t300
3\t"Cosy\tGamma\tTent\t$50.00\t10\t20\t{wifi}\t1\t
4\tUnpriced\tAardvark\tTent\t\t10\t20\t{}\t1\t
"""


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "listings_us.csv").write_text(LISTINGS_TSV)
    return lambda *args: cli.main(
        [*args, f"--input={tmp_path}", f"--output={tmp_path}/out"]
    )


def read_output_lines(tmp_path) -> list[str]:
    (part_file,) = (tmp_path / "out").glob("part-*")
    return part_file.read_text().splitlines()


def test_default_job_counts_cities_and_output_is_not_overwritten(run, tmp_path, capsys):
    assert run() == 0
    assert run("city_names") == 1
    assert "already exists" in capsys.readouterr().err
    assert read_output_lines(tmp_path) == ['"number_of_distinct_cities"', '"4"']


def test_city_avg_price_sorts_by_price_descending(run, tmp_path):
    assert run("city_avg_price") == 0
    expected_rows = ["Beta,1100.00", "Alpha,100.00", "Gamma,50.00", "Aardvark,"]
    assert read_output_lines(tmp_path) == ["city,avg_booking_price", *expected_rows]


def test_alternative_listings_accepts_request_arguments(run, tmp_path):
    request = "--listing-id 1 --date none --max-price-increase-pct 1000 --max-distance-km 0.5 --n 5"
    assert run("alternative_listings", *request.split()) == 0
    assert read_output_lines(tmp_path) == [
        "listing_id\tlisting_name\tnumber_of_common_amenities\tdistance\tprice",
        '3\t"""Cosy"\t1\t0.0\t50.00',
        "2\tPlain\t0\t0.0\t1100.00",
    ]


def test_unknown_listing_id_reports_error(run, tmp_path, capsys):
    assert run("anchor_listing_export", "--listing-id", "99") == 1
    assert "no listing with the id 99" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_path_option_accepts_file_or_directory(spark, tmp_path, capsys):
    (tmp_path / "export.tsv").write_text(LISTINGS_TSV)
    for path in (tmp_path / "export.tsv", tmp_path):
        assert cli.main(["city_names", "--path", f"listings={path}"]) == 0
        assert "Gamma" in capsys.readouterr().out


def test_malformed_lines_fail_only_in_strict_mode(run, tmp_path, capsys):
    (tmp_path / "listings_more.tsv").write_text(
        "id\tcity\na short line made up for the test\n"
    )
    assert run("--strict-lines") == 1
    assert "too short" in capsys.readouterr().err
    assert run() == 0


def test_sample_option_samples_input(run, tmp_path):
    assert run("--sample", "0") == 0
    assert read_output_lines(tmp_path)[1] == '"0"'


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out
