"""Causes of retirements against SQL, and with unknown codes and untidy texts."""

import pytest

from pitwall.plans import survival
from tests.support import RACING_TABLES, assert_matches_sql, data_dir, duck_over


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_causes_match_the_reference_sql(spark, scale):
    folder = data_dir(scale)
    assert_matches_sql(survival.retirement_causes_job(spark, folder), duck_over(folder, (*RACING_TABLES, "status")),
                       survival.RETIREMENT_CAUSES_SQL)


def test_one_cause_for_texts_that_differ_in_case_and_blanks(spark):
    results = spark.createDataFrame(
        [(1, 1, "R", "5"), (1, 1, "R", "5"), (2, 1, "R", "6"), (3, 1, "R", "9"), (4, 1, "3", "5"), (5, 8, "R", "5"),
         (6, 1, "R", None)], "resultId bigint, raceId bigint, positionText string, statusId string")
    races = spark.createDataFrame([(1, 2020)], "raceId bigint, year int")
    status = spark.createDataFrame([(5, " Engine"), (6, "ENGINE ")], "statusId bigint, status string")
    assert {tuple(r) for r in survival.retirement_causes(results, races, status).collect()} == {
        (2020, "engine", 2, 0.5), (2020, None, 2, 0.5)}
