"""Race documents and delivery comparisons on a few rows made up for the test."""

import datetime as dt

from pitwall.plans.documents import race_documents
from pitwall.plans.quality import delivery_changes


def test_race_document_nests_stops_in_ordered_entries(spark):
    make = spark.createDataFrame
    day = dt.date(2020, 5, 1)
    races = make([(1, 2020, 1, 9, "A Grand Prix", day), (2, 2020, 2, 8, "B Grand Prix", day)],
                 "raceId long, year int, round int, circuitId long, name string, date date")
    circuits = make([(9, "Ring")], "circuitId long, name string")
    drivers = make([(1, ("Ann", "Lee")), (2, (None, "Ray"))],
                   "driverId long, name struct<forename:string,surname:string>")
    teams = make([(5, "Team")], "constructorId long, name string")
    results = make([(11, 1, 2, 5, "2", 2, 1, 50, 6.0), (10, 1, 1, 6, "1", 1, 2, 50, None),
                    (10, 1, 1, 6, "1", 1, 2, 50, None), (12, 3, 1, 5, "1", 1, 1, 9, 1.0)],
                   "resultId long, raceId long, driverId long, constructorId long, positionText string,"
                   " positionOrder int, grid int, laps int, points float")
    stops = make([(1, 1, "2", 30, None), (1, 1, "1", 10, 2500), (1, 1, "1", 10, 2500), (1, 7, "1", 3, 9)],
                 "raceId long, driverId long, stop string, lap int, milliseconds int")
    got = {r["race_id"]: r for r in
           race_documents(races, circuits, results, drivers, teams, stops).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["circuit"], got[2]["circuit"], got[2]["results"]) == ("Ring", None, [])
    assert [tuple(r) for r in got[1]["results"]] == [
        ("1", 1, "Ann Lee", None, 2, 50, None, [("1", 10, 2500), ("2", 30, None)]),
        ("2", 2, None, "Team", 1, 50, 6.0, [])]


def test_delivery_changes_and_their_mirror_image(spark):
    columns = "resultId long, points float, grid int"
    old = spark.createDataFrame([(1, 1.0, 1), (2, None, 2), (3, 3.0, None), (3, 3.0, None), (4, 4.0, 4)],
                                columns)
    new = spark.createDataFrame([(2, None, 2), (3, None, 3), (4, 4.0, 5), (5, None, None)], columns)

    def changes(a, b):
        return {r["result_id"]: (r["change"], r["changed_columns"]) for r in delivery_changes(a, b).collect()}

    both = {3: ("changed", ["grid", "points"]), 4: ("changed", ["grid"])}
    assert changes(old, new) == both | {1: ("removed", []), 5: ("added", [])}
    assert changes(new, old) == both | {1: ("added", []), 5: ("removed", [])}
