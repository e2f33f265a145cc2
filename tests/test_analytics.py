"""Test reports on stress inputs and compare approximate queries with exact results."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np

from aeromart.analytics import queries
from aeromart.analytics.airlines import reliability
from aeromart.marts.physical import winning_listings
from aeromart.marts.staging import stage_listings
from tests.builders import at, frame, operated_by, raw_row, record, write_tables
from tests.compare import assert_matches, assert_same_rows, rows_of, run_specification


def leg(
    number, origin, destination, departure_minute, duration_minutes, delay, **overrides
):
    """Build a raw listing for a flight that departs and arrives `delay` minutes late."""
    scheduled = at("2026-06-24") + timedelta(minutes=departure_minute)
    endpoints = {"departure": (origin, 0), "arrival": (destination, duration_minutes)}
    for endpoint, (airport, offset) in endpoints.items():
        overrides[endpoint] = {
            "iata": airport,
            "delay": delay,
            "scheduled": (scheduled + timedelta(minutes=offset)).isoformat(),
            "actual": (scheduled + timedelta(minutes=offset + delay)).isoformat(),
        }
    return raw_row(f"leg-{number:03}", record(number=number, **overrides))


def test_transforms_compose_on_any_raw_dataframe(spark):
    rows = [
        raw_row("own", record(arrival__delay=20)),
        raw_row("shared", record("B", 900, flight__codeshared=operated_by("A", 100))),
        raw_row("other", record("A", 101, flight_status="cancelled")),
    ]
    raw_df = frame(spark, "flights_raw", rows)
    scores_df = (
        raw_df.transform(stage_listings)
        .transform(winning_listings)
        .transform(reliability)
    )
    assert rows_of(scores_df) == [("XA", 2, 0.5, 0.0, 1, 20.0, 0.0)]


def test_connections_at_skewed_hub_match_brute_force(spark, tmp_path, either_size):
    rng = Random(5)
    legs = []
    for number in range(900):
        route = rng.sample(["HUB", rng.choice(["AAA", "BBB", "CCC", "HUB"])], 2)
        departure_minute = 5 * rng.randrange(160) + rng.choice(
            [0, 0, 0, 1 / 60_000_000, 0.5]
        )
        status = rng.choice(["landed"] * 8 + ["cancelled", None])
        delay = 5 * rng.randrange(-2, 30)
        legs.append(
            leg(number, *route, departure_minute, 60, delay, flight_status=status)
        )
    data_dir = write_tables(tmp_path, flights_raw=legs)
    expected = run_specification("missed_connections", data_dir)
    assert max(expected["missed"].to_pylist()) > 1000
    assert_matches(queries.missed_connections(spark, data_dir), expected)


def test_splitting_skewed_hour_preserves_counts(spark, tmp_path, as_if_large):
    rng = Random(9)
    legs = []
    for number in range(300):
        route, start_minute = [(("AAA", "HUB"), 0), (("HUB", "BBB"), 100)][number % 2]
        legs.append(
            leg(number, *route, start_minute + 20 * rng.random(), 60, rng.randrange(20))
        )
    data_dir = write_tables(tmp_path, flights_raw=legs)
    for query in (
        queries.missed_connections,
        queries.airport_peak_hour,
        queries.airborne_peak,
    ):
        assert_matches(
            query(spark, data_dir), run_specification(query.__name__, data_dir)
        )


def test_delay_chain_length_is_unbounded(spark, tmp_path, either_size):
    routes = [("AAA", "BBB"), ("BBB", "AAA")]
    airframe = {"icao24": "abc001"}
    legs = [
        leg(n, *routes[n % 2], 120 * n, 60, 14 if n == 50 else 15, aircraft=airframe)
        for n in range(60)
    ]
    chains_df = queries.delay_propagation_chains(
        spark, write_tables(tmp_path, flights_raw=legs)
    )
    assert rows_of(chains_df) == [
        ("leg-000", "ABC001", "BBB", "leg-049", 49, 49 * 15),
        ("leg-051", "ABC001", "AAA", "leg-059", 8, 8 * 15),
    ]


def test_airport_importance_matches_pagerank_of_flown_routes(spark, awkward_dir):
    table = run_specification("physical_flights", awkward_dir)
    flights = rows_of(table, "origin", "destination", "flight_status")
    routes = Counter(flight[:2] for flight in flights if flight[2] != "cancelled")
    airports = sorted({airport for route in routes for airport in route})
    adjacency = np.array([[routes[a, b] for b in airports] for a in airports])
    rank = np.full(len(airports), 1 / len(airports))
    for _ in range(300):
        rank = 0.15 / len(airports) + 0.85 * (rank / adjacency.sum(axis=1)) @ adjacency
    expected = zip(airports, rank, adjacency.sum(axis=1))
    assert_same_rows(rows_of(queries.airport_importance(spark, awkward_dir)), expected)


def test_approx_quantiles_are_observed_delays_within_rank_error(
    spark, large_sample_dir
):
    delays = defaultdict(list)
    flights = run_specification("physical_flights", large_sample_dir)
    for carrier, delay in rows_of(
        flights, "operating_carrier", "arrival_delay_minutes"
    ):
        if delay is not None:
            delays[carrier].append(delay)
    result = rows_of(queries.approx_delay_quantiles(spark, large_sample_dir))
    assert {row[0]: row[1] for row in result} == {
        c: len(values) for c, values in delays.items()
    }
    for carrier, count, *estimates in result:
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            ranks = [
                n for n, delay in enumerate(delays[carrier], 1) if delay == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_approx_distinct_flights_are_within_five_percent(spark, large_sample_dir):
    keys = defaultdict(list)
    listings = run_specification("operated_listings", large_sample_dir)
    for ingested_at, key in rows_of(listings, "ingestion_timestamp", "flight_key"):
        for period in (f"{ingested_at:%Y-%m-%d}", f"{ingested_at:%Y-%m}", "all"):
            keys[period].append(key)
    result = rows_of(queries.approx_distinct_flights(spark, large_sample_dir))
    assert {row[0]: row[1] for row in result} == {
        p: len(values) for p, values in keys.items()
    }
    for period, _, estimate in result:
        exact = len(set(keys[period]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_busiest_route_counts_are_exact(spark, sample_dir):
    listings = run_specification("stg_flights", sample_dir)
    pairs = rows_of(listings, "departure_airport_iata", "arrival_airport_iata")
    routes = Counter(pair for pair in pairs if None not in pair)
    total = routes.total()
    expected = [
        (*route, count, total)
        for route, count in routes.items()
        if count * 500 >= total
    ]
    assert_same_rows(
        rows_of(queries.approx_busiest_routes(spark, sample_dir)), expected
    )
