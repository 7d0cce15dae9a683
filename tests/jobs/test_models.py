"""Check that models beat their baselines on held-out data without data leakage."""

import datetime
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from staylens.jobs.hosts.blocked_nights import blocked_night_detection
from staylens.jobs.models import terms
from staylens.jobs.models.labels import neighbourhood_classifier
from staylens.jobs.models.occupancy import occupancy_forecast
from staylens.jobs.models.pricing import price_model
from staylens.jobs.models.segments import listing_segments
from staylens.jobs.models.suggestions import guest_recommendations
from tests.comparing import assert_same_rows, run_reference_query
from tests.tables import listing, edge_case_tables, write_tables


def read_scores(spark, output):
    return spark.read.parquet(str(output / "scores")).first()


def write_modified_tables(folder, table: str, get_overrides) -> str:
    """Write the edge-case tables, merging ``get_overrides(row)`` into each row of ``table``."""
    tables = edge_case_tables()
    tables[table] = [row | get_overrides(row) for row in tables[table]]
    return write_tables(folder, **tables)


def is_held_out(listing_id: int | None) -> bool:
    return listing_id is not None and listing_id % 5 == 0


def test_price_model_beats_median_baseline(spark, sample_folder, tmp_path):
    rows = price_model(spark, sample_folder, str(tmp_path / "out")).collect()
    median = statistics.median_low(
        row.price for row in rows if row.price and not row.held_out
    )
    test_rows = [row for row in rows if row.price and row.held_out]
    error = statistics.mean(
        abs(math.log(row.predicted_price / row.price)) for row in test_rows
    )
    baseline = statistics.mean(abs(math.log(median / row.price)) for row in test_rows)
    assert error <= 0.7 * baseline
    assert read_scores(spark, tmp_path / "out") == pytest.approx(
        (len(test_rows), error, baseline)
    )
    assert_same_rows(
        price_model(spark, sample_folder, model=str(tmp_path / "out" / "model")), rows
    )


def test_held_out_prices_do_not_leak_into_predictions(spark, odd_folder, tmp_path):
    modified = write_modified_tables(
        tmp_path,
        "listings",
        lambda row: {"price": "7777"} if is_held_out(row["id"]) else {},
    )
    before, after = (
        price_model(spark, folder).drop("price") for folder in (odd_folder, modified)
    )
    assert all(0 < row.predicted_price < math.inf for row in before.collect())
    assert_same_rows(before, after)


@pytest.mark.parametrize("listing_id, expected", [(5, None), (6, 100.0)])
def test_price_model_handles_zero_or_one_training_row(
    spark, tmp_path, listing_id, expected
):
    folder = write_tables(tmp_path, listings=[listing(listing_id)])
    assert price_model(spark, folder).first().predicted_price == expected


def make_amenities(listing_id: int, *extras: str) -> str:
    """Return every 30th of 2,100 synthetic amenities, offset by listing ID, plus ``extras``."""
    return ",".join(
        [*(f"common{n}" for n in range(listing_id % 30, 2100, 30)), *extras]
    )


def test_price_model_learns_rare_amenity_premium_and_logs_metrics(
    spark, tmp_path, capsys
):
    premium_ids = set(range(0, 1500, 37))
    listings = [
        (
            listing(n, amenities=make_amenities(n, "Helipad"), price="1000")
            if n in premium_ids
            else listing(n, amenities=make_amenities(n))
        )
        for n in range(1500)
    ]
    for row in price_model(spark, write_tables(tmp_path, listings=listings)).collect():
        assert row.predicted_price == pytest.approx(row.price, rel=0.25)
    assert "price model: {'held_out_listings': 300" in capsys.readouterr().err


def test_classifier_meets_held_out_accuracy_threshold(spark, sample_folder, tmp_path):
    rows = neighbourhood_classifier(
        spark, sample_folder, str(tmp_path / "out")
    ).collect()
    correct = [
        row.label == row.predicted_neighbourhood
        for row in rows
        if row.held_out and row.label
    ]
    assert statistics.mean(correct) >= 0.55
    assert read_scores(spark, tmp_path / "out").accuracy == pytest.approx(
        statistics.mean(correct)
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_folder, tmp_path):
    modified = write_modified_tables(
        tmp_path,
        "neighborhood_test",
        lambda row: {"neighbourhood": "Leak"} if is_held_out(row["id"]) else {},
    )
    before, after = (
        neighbourhood_classifier(spark, folder) for folder in (odd_folder, modified)
    )
    rows = before.collect()
    train_labels = {row.label for row in rows if row.label and not row.held_out}
    assert {row.predicted_neighbourhood for row in rows} <= train_labels
    assert_same_rows(before.drop("label"), after.drop("label"))


def test_forecast_beats_constant_baseline(spark, sample_folder, tmp_path):
    rows = occupancy_forecast(spark, sample_folder, str(tmp_path / "out")).collect()
    mean_past_share = statistics.mean(row.past_share for row in rows)
    test_rows = [row for row in rows if row.actual_share is not None]
    mse = statistics.mean(
        (row.predicted_share - row.actual_share) ** 2 for row in test_rows
    )
    baseline = statistics.mean(
        (mean_past_share - row.actual_share) ** 2 for row in test_rows
    )
    assert mse <= baseline / 2
    assert read_scores(spark, tmp_path / "out") == pytest.approx(
        (len(test_rows), mse, baseline)
    )


def test_target_month_does_not_leak_into_forecast(spark, odd_folder, tmp_path):
    modified = write_modified_tables(
        tmp_path,
        "calendar",
        lambda row: {"available": "f"} if str(row["date"]) > "2017-02" else {},
    )
    before, after = (
        occupancy_forecast(spark, folder) for folder in (odd_folder, modified)
    )
    assert_same_rows(before.drop("actual_share"), after.drop("actual_share"))
    assert all(0 <= row.predicted_share <= 1 for row in before.collect())
    query = """SELECT id, avg(1 - available::INT) FILTER (date < '2017-02-01') AS past,
            avg(1 - available::INT) FILTER (date BETWEEN '2017-02-01' AND '2017-02-28')
        FROM first_rows JOIN typed_calendar ON listing_id = id GROUP BY id HAVING past >= 0"""
    assert_same_rows(
        before.drop("predicted_share"), run_reference_query(odd_folder, query)
    )


def test_segments_converge_to_compact_clusters(spark, any_folder, tmp_path):
    query = "SELECT id, amenities FROM first_rows WHERE len(amenities) > 0"
    sets = dict(run_reference_query(any_folder, query))
    rows = listing_segments(spark, any_folder, str(tmp_path / "out")).collect()
    assert sorted(row.listing_id for row in rows) == sorted(sets)

    vocab = sorted({name for amenities in sets.values() for name in amenities})
    points = np.array(
        [[name in sets[row.listing_id] for name in vocab] for row in rows], float
    )
    segment_ids, labels = np.unique([row.segment for row in rows], return_inverse=True)
    centroids = np.array(
        [points[labels == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.squared_distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert assigned_distances.sum() <= 0.8 * ((points - points.mean(axis=0)) ** 2).sum()
    for centroid in spark.read.parquet(str(tmp_path / "out" / "centres")).collect():
        index = list(segment_ids).index(centroid.segment)
        assert centroid.share == pytest.approx(
            centroids[index, vocab.index(centroid.amenity)]
        )


@pytest.mark.parametrize(
    "coordinates", [terms.MAX_COORDINATES, 16], ids=["exact", "hashed"]
)
def test_segments_account_for_rare_amenities(spark, tmp_path, monkeypatch, coordinates):
    monkeypatch.setattr(terms, "MAX_COORDINATES", coordinates)
    rng = random.Random(3)
    points = np.zeros((240, 1100 + 8 * 150))
    for listing_id, point in enumerate(points):
        point[rng.sample(range(1100), 1090)] = 1
        point[
            [1100 + listing_id % 8 * 150 + n for n in rng.sample(range(150), 120)]
        ] = 1
    listings = [
        listing(listing_id, amenities=",".join(f"a{n}" for n in np.flatnonzero(point)))
        for listing_id, point in enumerate(points)
    ]
    df = listing_segments(spark, write_tables(tmp_path, listings=listings)).orderBy(
        "listing_id"
    )
    segment_ids, labels = np.unique(
        [row.segment for row in df.collect()], return_inverse=True
    )
    centroids = np.array(
        [points[labels == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.95
    )


def stays_by_guest(folder: str, date_operator: str) -> dict[int, set[int]]:
    query = f"""SELECT reviewer_id, id FROM first_rows JOIN typed_reviews ON listing_id = id
        WHERE reviewer_id IS NOT NULL AND date {date_operator} '2016-09-01'"""
    stays = defaultdict(set)
    for guest_id, listing_id in run_reference_query(folder, query):
        stays[guest_id].add(listing_id)
    return stays


def test_recommendations_are_unseen_complete_and_scored(
    spark, any_folder, sample_folder, tmp_path
):
    train_stays = stays_by_guest(any_folder, "<")
    test_stays = stays_by_guest(any_folder, ">=")
    popularity = Counter(
        listing_id for stays in train_stays.values() for listing_id in stays
    )
    by_popularity = sorted(
        popularity, key=lambda listing_id: (-popularity[listing_id], listing_id)
    )
    recommendations = defaultdict(dict)
    for row in guest_recommendations(
        spark, any_folder, str(tmp_path / "out")
    ).collect():
        recommendations[row.reviewer_id][row.listing_id] = row.rank

    hits = []
    for guest_id, stays in train_stays.items():
        candidates = (
            [item for item in by_popularity if item not in stays]
            if len(stays) > 1
            else []
        )
        ranks = recommendations.pop(guest_id, {})
        assert ranks.keys() <= set(candidates)
        assert sorted(ranks.values()) == list(range(1, min(10, len(candidates)) + 1))
        if ranks and (new_stays := test_stays[guest_id] - stays):
            hits.append(
                (bool(new_stays & ranks.keys()), bool(new_stays & set(candidates[:10])))
            )
    assert not recommendations
    hit_rate, baseline = np.mean(hits, axis=0)
    scores = read_scores(spark, tmp_path / "out")
    assert scores == pytest.approx((len(hits), hit_rate, baseline))
    if any_folder == sample_folder:
        assert hit_rate >= 1.5 * baseline


def test_long_unavailable_run_is_blocked_unless_explained_by_demand_or_min_stay(
    spark, tmp_path
):
    low_demand = 1
    high_demand = 2
    monthly = 3
    short_run = 4
    listings = [
        *map(listing, (low_demand, high_demand, short_run)),
        listing(monthly, minimum_nights="30"),
    ]
    calendar = [
        {"listing_id": listing_id, "date": f"2016-12-{day:02d}", "available": "f"}
        for listing_id, nights in {
            low_demand: 30,
            high_demand: 30,
            monthly: 30,
            short_run: 4,
        }.items()
        for day in range(1, nights + 1)
    ]
    reviews = [{"listing_id": high_demand, "date": "2016-11-01"}] * 70
    folder = write_tables(
        tmp_path, listings=listings, calendar=calendar, reviews=reviews
    )
    runs_df = blocked_night_detection(spark, folder).select(
        "listing_id", "blocked", "income"
    )
    expected = [
        (low_demand, True, 0),
        (high_demand, False, 3000),
        (monthly, False, 3000),
        (short_run, False, 400),
    ]
    assert_same_rows(runs_df, expected)


def test_blocked_night_precision_and_recall_on_simulated_data(spark, tmp_path):
    rng = random.Random(6)
    days = [datetime.date(2016, 12, 1) + datetime.timedelta(n) for n in range(90)]
    calendar, reviews, ground_truth = [], [], set()
    for i in range(300):
        demand, occupancy = rng.uniform(0.02, 0.6), []
        while len(occupancy) < len(days):
            occupancy += [rng.random() < demand] * rng.randint(1, 5)
        start = rng.randrange(40)
        blocked_days = days[start : start + rng.randint(10, 60)] if i % 3 == 0 else []
        ground_truth |= {(i, day) for day in blocked_days}
        calendar += [
            {
                "listing_id": i,
                "date": str(day),
                "available": "tf"[is_booked or day in blocked_days],
            }
            for day, is_booked in zip(days, occupancy)
        ]
        reviews += [{"listing_id": i, "date": "2016-11-01"}] * round(
            demand * 365 / 3 * 0.7
        )
    listings = [listing(i) for i in range(300)]
    folder = write_tables(
        tmp_path, listings=listings, calendar=calendar, reviews=reviews
    )
    predicted = {
        (run.listing_id, run.first_night + datetime.timedelta(n))
        for run in blocked_night_detection(spark, folder).filter("blocked").collect()
        for n in range(run.nights)
    }
    assert len(predicted & ground_truth) >= 0.9 * len(predicted)
    assert len(predicted & ground_truth) >= 0.8 * len(ground_truth)


def test_classifies_each_unavailable_night_once(spark, odd_folder):
    query = """SELECT id, count(*) FROM (
        SELECT id FROM first_rows JOIN typed_calendar ON listing_id = id
        WHERE date IS NOT NULL GROUP BY id, date HAVING NOT bool_or(available)) GROUP BY id"""
    df = blocked_night_detection(spark, odd_folder).filter(
        "blocked IS NOT NULL AND income >= 0"
    )
    assert_same_rows(
        df.groupBy("listing_id").sum("nights"), run_reference_query(odd_folder, query)
    )
