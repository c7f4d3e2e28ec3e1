"""Graph jobs against brute-force versions computed in plain Python / numpy."""

from collections import defaultdict, deque

import numpy as np
import pytest

from pitwall.operators import graph
from pitwall.plans import graphs
from pitwall.sources import read_source_table


def _result_rows(spark, folder):
    df = read_source_table(spark, folder, "results").dropDuplicates(["resultId"])
    return [tuple(r) for r in df.select("raceId", "constructorId", "driverId", "positionOrder").collect()]


def _teammate_adjacency(rows):
    groups = defaultdict(set)
    for race, team, driver, _ in rows:
        groups[(race, team)].add(driver)
    adj = defaultdict(set)
    for members in groups.values():
        for a in members:
            adj[a] |= members - {a}
    drivers = {r[2] for r in rows}
    return drivers, adj


def _components(drivers, adj):
    comp = {}
    for d in sorted(drivers):
        if d in comp:
            continue
        seen, queue = {d}, deque([d])
        while queue:
            for nxt in adj[queue.popleft()]:
                if nxt not in seen:
                    seen.add(nxt)
                    queue.append(nxt)
        for m in seen:
            comp[m] = (min(seen), len(seen))
    return comp


def _pagerank(rows, damping=0.85):
    drivers = sorted({r[2] for r in rows})
    idx = {d: i for i, d in enumerate(drivers)}
    n = len(drivers)
    w = np.zeros((n, n))
    races = defaultdict(list)
    for race, _, driver, order in rows:
        races[race].append((order, driver))
    for entries in races.values():
        for oa, a in entries:
            for ob, b in entries:
                if ob < oa:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(5000):
        flow = np.zeros(n)
        live = out > 0
        flow += (s[live] / out[live]) @ w[live]
        new = (1 - damping) / n + damping * (flow + s[~live].sum() / n)
        if np.abs(new - s).max() < 1e-16:
            s = new
            break
        s = new
    return {d: s[idx[d]] for d in drivers}


@pytest.fixture(scope="module")
def rows001(spark, sf001):
    return _result_rows(spark, sf001)


def test_teammate_components_match_brute_force(spark, sf001, rows001):
    expected = _components(*_teammate_adjacency(rows001))
    got = {r.driver_id: (r.component, r.size) for r in graphs.teammate_components.job(spark, sf001).collect()}
    assert got == expected


def test_degrees_of_separation_match_brute_force(spark, sf001, rows001):
    drivers, adj = _teammate_adjacency(rows001)
    source = 1
    dist, queue = {source: 0}, deque([source])
    while queue:
        cur = queue.popleft()
        for nxt in adj[cur]:
            if nxt not in dist:
                dist[nxt] = dist[cur] + 1
                queue.append(nxt)
    got = {r.driver_id: r.hops for r in graphs.degrees_of_separation.job(spark, sf001).collect()}
    assert got == dist


def test_pagerank_matches_dense_power_iteration(spark, sf001, rows001):
    expected = _pagerank(rows001)
    got = graphs.driver_beat_pagerank.job(spark, sf001).collect()
    assert {r.driver_id for r in got} == set(expected)
    for r in got:
        assert r.score == pytest.approx(expected[r.driver_id], rel=1e-6)
    scores = [r.score for r in got]
    for r in got:
        assert r.place == 1 + sum(1 for s in scores if s > r.score + 1e-12)


def test_graphs_on_hand_built_results(spark):
    # Two teams over three races: 1-2 share team 10 in race 100, 2-3 share team 20 in race 101,
    # driver 4 races alone and driver 5 only in race 102 with team 30 beside 6.
    data = [
        (1, 100, 1, 10, 1), (2, 100, 2, 10, 2), (3, 101, 2, 20, 2), (4, 101, 3, 20, 1),
        (5, 101, 4, 40, 3), (6, 102, 5, 30, 1), (7, 102, 6, 30, 2), (7, 102, 6, 30, 2),
    ]
    df = spark.createDataFrame(data, "resultId long, raceId long, driverId long, constructorId long, "
                                     "positionOrder int")
    comps = {r.driver_id: (r.component, r.size) for r in graphs.teammate_components(df).collect()}
    assert comps == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 6: (5, 2)}
    hops = {r.driver_id: r.hops for r in graphs.degrees_of_separation(df, source=1).collect()}
    assert hops == {1: 0, 2: 1, 3: 2}
    rows = [(race, team, drv, order) for _, race, drv, team, order in set(data)]
    expected = _pagerank(rows)
    got = {r.driver_id: r.score for r in graphs.driver_beat_pagerank(df).collect()}
    assert got == pytest.approx(expected, rel=1e-6)


def test_a_step_of_scores_shuffles_sums_only(spark):
    base = (spark.createDataFrame([(1, 1, 7), (1, 2, 8), (2, 1, 8)], "race long, place int, driver long")
            .repartition("race").persist())
    base.count()  # as stored rows, they keep their places
    share = spark.createDataFrame([(7, 0.5), (8, 0.25)], "driver long, share double")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = graph._score_from_behind(base, share, "race", "place", "driver", send=True)
        plan = sent._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        assert plan.count("Exchange hashpartitioning") == 1
        dealt = graph._score_from_behind(base, share, "race", "place", "driver", send=False)
        assert sorted(map(tuple, sent.collect())) == sorted(map(tuple, dealt.collect())) == [(7, 0.25), (8, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
        base.unpersist()
