import json
import random

import pytest

from staylens.errors import MissingInputError
from staylens.jobs.models.outlines import infer_neighbourhood_outlines
from staylens.jobs.neighbourhoods.accuracy import assignment_accuracy
from staylens.jobs.neighbourhoods.profiles import neighbourhood_amenities
from staylens.jobs.neighbourhoods.repair import repair_boundaries
from staylens.sources.inputs import Inputs
from tests.comparing import assert_same_rows
from tests.tables import box, listing, polygon, write_tables


def signed_area(geometry_json: str | None) -> float:
    """Sum ring areas. With GeoJSON winding order, exterior rings are positive, holes negative."""
    polygons = json.loads(geometry_json)["coordinates"] if geometry_json else []
    edges = (
        edge for rings in polygons for ring in rings for edge in zip(ring, ring[1:])
    )
    return sum((x1 * y2 - x2 * y1) / 2 for (x1, y1), (x2, y2) in edges)


def run_repair_boundaries(spark, folder, *geometries: str, **options) -> list:
    source = write_tables(
        folder, boundaries=[{"geometry_json": text} for text in geometries]
    )
    return repair_boundaries(spark, source, **options).orderBy("feature_pos").collect()


def test_neighbourhood_amenities_uses_provided_mapping(spark, tmp_path):
    (tmp_path / "mapping.csv").write_text(
        "listings_id,assigned_neighbourhood\n1,By hand\n"
    )
    folder = write_tables(
        tmp_path, listings=[listing(1), listing(2, amenities="{Pool}")]
    )
    amenities_df = neighbourhood_amenities(
        spark, folder, mapping=str(tmp_path / "mapping.csv")
    )
    assert_same_rows(amenities_df, [("By hand", "tv,wifi")])


def test_rejects_partially_written_mapping(spark, odd_folder, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(MissingInputError, match="unfinished"):
        neighbourhood_amenities(spark, odd_folder, mapping=str(tmp_path))


def test_assigns_overlaps_to_first_feature(spark, tmp_path):
    rows = run_repair_boundaries(
        spark,
        tmp_path,
        polygon(box(0, 0, 2, 2)),
        polygon(box(1, 0, 3, 1)[::-1]),
        polygon(box(0, 0, 2, 2)),
        polygon(box(-1, -1, 5, 5), box(3, 3, 4, 4)),
        polygon([[10, 0], [12, 2], [12, 0], [10, 2]]),
        "not a geometry",
    )
    assert [signed_area(row.geometry_json) for row in rows] == pytest.approx(
        [4, 1, 0, 30, 2, 0]
    )
    assert [rows[i].status for i in (0, 2, 5)] == ["rebuilt", "absorbed", "not_json"]


def test_merges_slivers_into_adjacent_polygon(spark, tmp_path):
    width = 1e-5
    rows = run_repair_boundaries(
        spark,
        tmp_path,
        polygon(box(0, 0, 1, 1), box(0.2, 0.2, 0.2 + width, 0.8)),
        polygon(box(0.5, 0, 1 + width, 1)),
    )
    assert [signed_area(row.geometry_json) for row in rows] == pytest.approx(
        [1 + width, 0], abs=1e-9
    )


def test_inferred_boundaries_meet_held_out_accuracy_threshold(
    spark, sample_folder, tmp_path
):
    source = sample_folder.removesuffix("sf0.01") + "sf0.1"
    labels_df = (
        Inputs(spark, source).raw("neighborhood_test").filter("neighbourhood <> ''")
    )
    train, held_out, output = (
        str(tmp_path / name) for name in ("known", "held-out", "drawn")
    )
    labels_df.filter("id % 5 <> 0").write.parquet(train)
    labels_df.filter("id % 5 = 0").write.parquet(held_out)
    infer_neighbourhood_outlines(
        spark, Inputs(spark, source, {"neighborhood_test": train}), output
    )
    eval_inputs = Inputs(
        spark, source, {"neighborhood_test": held_out, "boundaries": output}
    )
    assert assignment_accuracy(spark, eval_inputs).first().match_percent >= 65
