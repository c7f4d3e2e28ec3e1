"""Driver and car ratings against a dense solution of the same least squares."""

from collections import defaultdict

import numpy as np
import pytest

from pitwall.operators.regression import ridge_effects
from pitwall.plans import ratings
from pitwall.sources import read_source_table


def _dense(results, years, penalty=10.0):
    races = defaultdict(list)
    for _, race, driver, team, order in set(results):
        if race in years:
            races[race].append((driver, team, order))
    rows = []
    for race, entries in races.items():
        for driver, team, order in entries if len(entries) > 1 else ():
            beaten = sum((o > order) + (o == order) / 2 for _, _, o in entries) - 0.5
            rows.append((("driver", driver, None, None), ("car", None, team, years[race]),
                         beaten / (len(entries) - 1)))
    ids = {x: i for i, x in enumerate(dict.fromkeys(x for r in rows for x in r[:2]))}
    a, b, n = np.eye(len(ids)) * penalty, np.zeros(len(ids)), np.zeros(len(ids))
    for one, two, score in rows:
        pair = [ids[one], ids[two]]
        a[np.ix_(pair, pair)] += 1
        b[pair] += score - 0.5
        n[pair] += 1
    values = np.linalg.solve(a, b) + 0.5
    return {x: (n[i], values[i]) for x, i in ids.items()}


def _check(got, expected):
    found = {tuple(r)[:4]: (r["results"], r["rating"]) for r in got.collect()}
    assert found.keys() == expected.keys()
    for key, (n, rating) in expected.items():
        assert found[key][0] == n and found[key][1] == pytest.approx(rating, rel=2e-5)


def test_ratings_equal_the_dense_solution(spark, sf001):
    results = read_source_table(spark, sf001, "results").select(
        "resultId", "raceId", "driverId", "constructorId", "positionOrder").collect()
    years = {r["raceId"]: r["year"] for r in read_source_table(spark, sf001, "races").collect()}
    _check(ratings.driver_car_ratings.job(spark, sf001), _dense(map(tuple, results), years))


def test_ratings_of_hand_made_results(spark):
    # A tie, a repeated row, a race with one result and an unknown race.
    rows = [(1, 1, 1, 10, 1), (2, 1, 2, 10, 2), (3, 1, 3, 20, 2), (3, 1, 3, 20, 2), (4, 2, 1, 20, 1),
            (5, 3, 1, 10, 1), (6, 3, 2, 20, 2), (7, 9, 5, 10, 1), (8, 9, 6, 10, 2)]
    results = spark.createDataFrame(
        rows, "resultId long, raceId long, driverId long, constructorId long, positionOrder int")
    races = spark.createDataFrame([(1, 2000), (2, 2000), (3, 2001)], "raceId long, year int")
    _check(ratings.driver_car_ratings(results, races), _dense(rows, {1: 2000, 2: 2000, 3: 2001}))
    assert ratings.driver_car_ratings(results.limit(0), races).count() == 0


def test_size_estimates_stay_short_over_many_rounds(spark):
    # A chain of 60 ids takes a good many rounds.
    chain = spark.range(60).selectExpr("2 * (id DIV 2) AS one", "2 * ((id + 1) DIV 2) + 1 AS two", "1L AS n",
                                       "CAST(id % 5 AS DOUBLE) AS total")
    effects = ridge_effects(chain, penalty=1.0)
    size = effects._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert size.bit_length() < 5_000
