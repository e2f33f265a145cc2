"""Tests of the models against exact solutions and on held-out flights."""

import json
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from aeromart.learning import airports, late_arrival, matching, queries, regression
from aeromart.learning.late_arrival import LateArrivalModel
from tests import awkward
from tests.builders import at, frame, raw_row, record, write_tables
from tests.compare import assert_same_rows, rows_of, run_specification


def load_physical_flights(data_dir):
    return run_specification("physical_flights", data_dir).to_pandas()


def area_under_curve(labels, scores):
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


@pytest.mark.parametrize(
    ("folder", "floor"), [("sample_dir", 0.58), ("large_sample_dir", 0.66)]
)
def test_late_arrival_model_meets_minimum_auc_on_holdout(spark, request, folder, floor):
    data_dir = request.getfixturevalue(folder)
    scored = queries.late_arrival_model(spark, data_dir).toPandas()
    flights = load_physical_flights(data_dir)
    assert sorted(scored.raw_id) == sorted(
        flights[flights.flight_date >= queries.TEST_FROM].raw_id
    )
    assert scored.late_probability.between(0, 1).all()
    labelled = scored.dropna()
    assert (
        area_under_curve(labelled.is_late.astype(bool), labelled.late_probability)
        >= floor
    )


def test_holdout_outcomes_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    test_ids = (
        load_physical_flights(awkward_dir)
        .query("flight_date >= @queries.TEST_FROM")
        .raw_id
    )
    rows = awkward.tables()["flights_raw"]
    for row in rows:
        if row["raw_id"] in test_ids.values:
            listing = json.loads(row["raw_payload"])
            listing["arrival"]["delay"] = listing["departure"]["delay"] = 500
            row["raw_payload"] = json.dumps(listing)
    before, after = (
        rows_of(
            queries.late_arrival_model(spark, data_dir), "raw_id", "late_probability"
        )
        for data_dir in (awkward_dir, write_tables(tmp_path, flights_raw=rows))
    )
    assert_same_rows(after, before)


def test_late_probability_is_one_half_without_training_data(spark, awkward_dir):
    flights = spark.createDataFrame(run_specification("physical_flights", awkward_dir))
    scored = LateArrivalModel.fit(flights.limit(0)).score(flights)
    assert_same_rows(rows_of(scored.select("late_probability").distinct()), [(0.5,)])


def test_fit_converges_or_raises_at_iteration_limit(spark, awkward_dir, monkeypatch):
    flights = spark.createDataFrame(run_specification("physical_flights", awkward_dir))
    *_, prev_loss, final_loss = LateArrivalModel.fit(
        flights
    ).regression.summary.objectiveHistory
    assert final_loss == pytest.approx(prev_loss, rel=1e-7)
    monkeypatch.setattr(late_arrival, "MAX_PASSES", 2)
    with pytest.raises(ArithmeticError):
        LateArrivalModel.fit(flights)


def test_delay_regression_matches_least_squares_solution(spark, awkward_dir):
    flights = load_physical_flights(awkward_dir)
    flights = flights.dropna(
        subset=["departure_delay_minutes", "arrival_delay_minutes"]
    )
    minutes = (flights.arrival_scheduled - flights.departure_scheduled) / pd.Timedelta(
        minutes=1
    )
    flights = flights.assign(one=1.0, minutes=minutes)[minutes > 0]
    features = flights[["one", "departure_delay_minutes", "minutes"]].to_numpy()
    delays = flights.arrival_delay_minutes.to_numpy()
    is_train = flights.flight_date < queries.TEST_FROM
    weights = np.linalg.lstsq(features[is_train], delays[is_train])[0]
    rmse = np.sqrt(np.mean((features @ weights - delays)[~is_train] ** 2))
    expected = [(is_train.sum(), (~is_train).sum(), *weights, rmse)]
    assert_same_rows(
        rows_of(queries.arrival_delay_regression(spark, awkward_dir)), expected
    )


@pytest.mark.parametrize("seconds", ["3600", "600 + id * 7"])
def test_rank_deficient_regression_returns_nulls(spark, seconds):
    flights = spark.range(9).selectExpr(
        "date_add(DATE '2026-12-03', int(id)) AS flight_date",
        "id AS departure_delay_minutes",
        "id * id AS arrival_delay_minutes",
        "timestamp_seconds(0) AS departure_scheduled",
        f"timestamp_seconds({seconds}) AS arrival_scheduled",
    )
    fit = regression.fit_arrival_delay(flights, queries.TEST_FROM)
    assert rows_of(fit) == [(7, 2, None, None, None, None)]


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_adjusted_delays_match_exact_ridge_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    flights = load_physical_flights(data_dir).dropna(
        subset=["operating_carrier", "departure_delay_minutes"]
    )
    delays = flights.departure_delay_minutes
    design = pd.get_dummies(flights[["operating_carrier", "origin"]], dtype=float)
    normal_matrix = design.T @ design + 10 * np.eye(design.shape[1])
    effects = dict(
        zip(design, np.linalg.solve(normal_matrix, design.T @ (delays - delays.mean())))
    )
    expected = [
        (
            carrier,
            len(group),
            group.mean(),
            delays.mean() + effects[f"operating_carrier_{carrier}"],
        )
        for carrier, group in delays.groupby(flights.operating_carrier)
    ]
    assert_same_rows(rows_of(queries.airline_adjusted_delay(spark, data_dir)), expected)


def test_adjusted_delays_stay_exact_with_high_cardinality_features(spark):
    rng, size = np.random.default_rng(1), 20_000
    carrier = rng.zipf(1.3, size) % 150
    origin = rng.integers(0, 5_000, size)
    delay = rng.integers(0, 60, size) + carrier % 7 + origin % 11
    columns = {"operating_carrier": carrier.astype(str), "origin": origin.astype(str)}
    flights = spark.createDataFrame(
        pd.DataFrame({**columns, "departure_delay_minutes": delay})
    )

    # Eliminate the origin effects (Schur complement) to get a small dense system.
    counts = np.zeros((150, 5_000))
    centered = delay - delay.mean()
    np.add.at(counts, (carrier, origin), 1)
    scaled = counts / (counts.sum(axis=0) + 10)
    normal_matrix = np.diag(counts.sum(axis=1) + 10) - scaled @ counts.T
    rhs = np.bincount(carrier, centered, 150) - scaled @ np.bincount(
        origin, centered, 5_000
    )
    expected = delay.mean() + np.linalg.solve(normal_matrix, rhs)
    result = rows_of(
        regression.compute_adjusted_delays(flights),
        "operating_carrier",
        "adjusted_delay",
    )
    assert_same_rows(result, [(str(code), expected[code]) for code in set(carrier)])


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample_dir):
    traffic = run_specification("airport_traffic", sample_dir)
    movements = {(row[0], row[1]): row[-1] for row in rows_of(traffic)}
    result = rows_of(queries.airport_traffic_forecast(spark, sample_dir))
    codes = {
        code
        for code, day in movements
        if queries.HISTORY_FROM <= day <= queries.HISTORY_UNTIL
    }
    forecast_keys = [
        (code, date(2026, 12, day)) for code in sorted(codes) for day in range(16, 23)
    ]
    assert [row[:3] for row in result] == [
        (*key, movements.get(key, 0)) for key in forecast_keys
    ]

    naive = [
        movements.get((code, day.replace(day=day.day - 7)), 0)
        for code, day in forecast_keys
    ]
    actual, forecast = np.array([row[2:] for row in result]).T
    assert forecast.min() >= 0
    assert ((forecast - actual) ** 2).sum() <= 0.85 * ((naive - actual) ** 2).sum()

    history = spark.createDataFrame(traffic).where(
        col("flight_date") <= queries.HISTORY_UNTIL
    )
    backtest = airports.forecast_traffic(
        history, queries.HISTORY_FROM, queries.HISTORY_UNTIL
    )
    assert np.allclose([row[3] for row in rows_of(backtest)], forecast)


def test_forecast_ignores_single_day_outlier(spark):
    rows = [
        ("AAA", date(2026, 6, day), 10_000 if day == 9 else 10) for day in range(1, 31)
    ]
    traffic = frame(
        spark, "airport_iata string, flight_date date, movements bigint", rows
    )
    forecast = airports.forecast_traffic(traffic, date(2026, 6, 1), date(2026, 6, 30))
    assert_same_rows(rows_of(forecast, "forecast_movements"), [(10,)] * 7)


@pytest.mark.parametrize("folder", ["awkward_dir", "large_sample_dir"])
def test_clusters_converge_and_are_no_worse_than_quartile_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result = queries.airport_profile_clusters(spark, data_dir).toPandas()
    result = result.sort_values(["on_time_share", "origin"]).set_index("origin")
    points = result.filter(like="_share")

    flights = load_physical_flights(data_dir)
    outcome = pd.cut(
        flights.departure_delay_minutes, [-np.inf, 14, 59, np.inf], labels=False
    )
    counts = pd.crosstab(
        flights.origin, outcome.mask(flights.flight_status == "cancelled", 3)
    )
    counts = counts[counts.sum(axis=1) >= 10]
    assert sorted(result.index) == sorted(counts.index)
    assert np.allclose(points.mul(result.flights, axis=0), counts.loc[result.index])

    centroids = points.groupby(result.cluster_id).mean()
    assert set(centroids.index) <= {0, 1, 2, 3}
    distances = np.linalg.norm(
        points.values - centroids.loc[result.cluster_id].values, axis=1
    )
    min_distances = np.linalg.norm(
        points.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert np.allclose(distances, min_distances)
    quartiles = np.array_split(points.values, 4)
    baseline_inertia = sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles
    )
    assert (distances**2).sum() <= baseline_inertia + 1e-9


def test_corrupted_listings_match_their_original_flight(spark, sample_dir, tmp_path):
    rng = Random(6)
    rows = pq.read_table(f"{sample_dir}/flights_raw.parquet").to_pylist()
    invalid_ids = {
        row[0] for row in rows_of(queries.unidentified_listing_match(spark, sample_dir))
    }
    valid_ids = set(load_physical_flights(sample_dir).raw_id) - invalid_ids
    # Copy valid listings and deliberately apply one of these corruptions to each copy.
    corruptions = [
        lambda listing: listing.update(flight_date=None),
        lambda listing: listing.update(flight_date="1970-01-01"),
        lambda listing: listing.update(flight=None, airline=None),
        lambda listing: listing["departure"].update(iata=None),
        lambda listing: listing["arrival"].update(
            iata=listing["arrival"]["iata"].lower() + " "
        ),
    ]
    copies = []
    for row in rng.sample([row for row in rows if row["raw_id"] in valid_ids], 400):
        listing = json.loads(row["raw_payload"])
        rng.choice(corruptions)(listing)
        copies.append(raw_row(f"copy {row['raw_id']}", listing))

    data_dir = write_tables(tmp_path, flights_raw=rows + copies)
    result = queries.unidentified_listing_match(spark, data_dir)
    matches = dict(rows_of(result, "raw_id", "flight_raw_id"))
    assert (
        np.mean([f"copy {matches[row['raw_id']]}" == row["raw_id"] for row in copies])
        >= 0.97
    )


def test_matching_links_well_formed_errors_and_skips_valid_listings(spark, tmp_path):
    def make_listing(number, day, late=0, **overrides):
        """Build a listing. Each route has two carriers, each with two flights 20 minutes apart."""
        departure = at("2026-06-01 06:00") + timedelta(
            days=day, minutes=number % 2 * 20 + late
        )
        defaults = {
            "flight_date": str(departure.date()),
            "departure__scheduled": departure.isoformat(),
            "arrival__iata": f"Q{number // 4}",
        }
        return record("AB"[number // 2 % 2], 100 + number, **{**defaults, **overrides})

    # Each copy is deliberately corrupted with one of these overrides.
    def make_corruptions(number):
        return {
            "wrong_number": {"flight": {"number": str(900 + number)}},
            "wrong_flight_code": {"flight__icao": "XXA909"},
            "wrong_carrier": {"airline": {"iata": "XZ"}},
            "wrong_airport": {"arrival__iata": "LHX"},
            "wrong_date": {"flight_date": "2026-06-04"},
            "missing_date": {"flight_date": None, "late": -5},
        }

    rows = [
        raw_row(f"{number} {day} {poll}", make_listing(number, day))
        for number in range(20)
        for day in range(6)
        for poll in range(5 if day == 2 else 1 + (number + day) % 2 * 5)
    ]
    rows += [
        raw_row(f"{number} {defect}", make_listing(number, 2, **overrides))
        for number in range(20)
        for defect, overrides in make_corruptions(number).items()
    ]
    result = queries.unidentified_listing_match(
        spark, write_tables(tmp_path, flights_raw=rows)
    )
    matches = rows_of(result, "raw_id", "flight_raw_id", "defects")
    expected = [
        (f"{n} {defect}", f"{n} 2 0")
        for n in range(20)
        for defect in make_corruptions(n)
    ]
    assert [row[:2] for row in matches] == sorted(expected)
    assert all(raw_id.split()[1] in defects for raw_id, _, defects in matches)


def test_matching_scores_candidates_and_returns_null_when_unmatched(spark, tmp_path):
    rows = [
        raw_row("a1", record("A", 1)),
        raw_row("a2", record("A", 1)),
        raw_row("a3", record("A", 1, flight__icao="")),
        raw_row("b", record("B", 2)),
        raw_row("anonymous", record(airline=None, flight=None)),
        raw_row("by-icao", record("B", 2, airline__iata=None)),
        raw_row("nothing", {}),
        raw_row("stranger", record("C", 3, flight_date="2027-06-24")),
        raw_row("untimed", record("B", 2, departure={})),
    ]
    result = queries.unidentified_listing_match(
        spark, write_tables(tmp_path, flights_raw=rows)
    )
    assert rows_of(result, "raw_id", "flight_raw_id", "candidates", "confidence") == [
        ("a3", "a1", 1, 1.0),
        ("anonymous", "a1", 2, 0.75),
        ("by-icao", "b", 1, 1.0),
        ("nothing", None, 0, None),
        ("stranger", None, 0, None),
        ("untimed", "b", 1, 1.0),
    ]


def test_matching_filters_out_valid_flights_before_joins(
    spark, tmp_path, monkeypatch, either_size
):
    def lookup_spy(rows, table, keys, **kwargs):
        join_sizes[keys[0]] = max(rows.count(), table.count())
        return original_lookup(rows, table, keys, **kwargs)

    rows = [
        raw_row(f"{n}", record("A", n, arrival__iata=f"Q{n}")) for n in range(1, 301)
    ]
    rows += [
        raw_row(f"7 poll {n}", record("A", 7, arrival__iata="Q7")) for n in range(2)
    ]
    # These two listings are deliberately corrupted.
    rows += [
        raw_row("slip", record("A", 907, arrival__iata="Q7")),
        raw_row("undated", record("A", 9, arrival__iata="Q9", flight_date=None)),
    ]
    join_sizes, original_lookup = {}, matching.lookup
    monkeypatch.setattr(matching, "lookup", lookup_spy)
    result = queries.unidentified_listing_match(
        spark, write_tables(tmp_path, flights_raw=rows)
    )
    assert rows_of(result, "raw_id", "flight_raw_id") == [
        ("slip", "7"),
        ("undated", "9"),
    ]
    assert join_sizes["search"] < 30 and join_sizes["asker"] < 30
