"""Weight beside runs, and weight histories split into spells."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from paceline.operators.daily import daily_weight
from paceline.plans import trends
from paceline.sources import tables
from tests.helpers import check_against_sql, data_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_runs_with_weight(spark, name):
    check_against_sql(trends.runs_with_weight(spark, data_dir(name)), data_dir(name), trends.RUNS_WITH_WEIGHT_SQL)


def test_latest_reading_on_or_before_each_row(spark):
    def day(n):
        return dt.date(2025, 1, n)

    rows = spark.createDataFrame([(1, day(1), "a"), (1, day(5), "b"), (1, day(5), "c"), (1, day(9), "d"), (2, day(5), "e")],
                                 "subject_id long, local_date date, name string")
    readings = spark.createDataFrame([(1, day(5), 50.0), (1, day(8), None), (1, day(20), 70.0), (3, day(1), 80.0)],
                                     "subject_id long, local_date date, weight double")
    got = {r.name: r.weight for r in trends.with_latest(rows, readings, ["weight"]).collect()}
    assert got == {"a": None, "b": 50.0, "c": 50.0, "d": None, "e": None}


def _splits(n, least):
    """The starts of every split of n values into spells of ``least`` or more."""
    for count in range(max(1, n // least)):
        for inner in itertools.combinations(range(1, n), count):
            edges = [0, *inner, n]
            if count == 0 or min(b - a for a, b in zip(edges, edges[1:])) >= least:
                yield edges[:-1]


def test_spells_equal_an_exhaustive_search():
    rng = random.Random(4)
    for n in [1, 2, 3, 5, 6, 7, *[12] * 20]:
        level, values = 150.0, []
        for _ in range(n):
            level += rng.choice([0, 0, 0, 8, -8])
            values.append(level + rng.random())
        values = np.array(values)

        def cost(starts):
            return sum(((part - part.mean()) ** 2).sum() + 30 for part in np.split(values, starts[1:]))

        assert trends.spell_starts(values, 3) == min(_splits(n, 3), key=lambda s: (round(cost(s), 6), len(s)))
    assert trends.spell_starts(np.full(40, 150.0)) == [0]


def test_weight_shifts_cover_every_date_once(spark):
    base = data_dir("sf0.001")
    spells = trends.weight_shifts(spark, base).toPandas().sort_values(["subject_id", "start_date"])
    days = daily_weight(tables.weight_records(spark, base)).where("weight is not null").groupBy("subject_id").count().toPandas()
    assert spells.groupby("subject_id")["day_count"].sum().to_dict() == dict(zip(days["subject_id"], days["count"]))
    for _, person in spells.groupby("subject_id"):
        assert np.isnan(person["shift_lbs"].iloc[0]) and (person["start_date"].iloc[1:].values > person["end_date"].iloc[:-1].values).all()
        assert np.allclose(person["shift_lbs"].iloc[1:], person["mean_weight_lbs"].diff().iloc[1:])
        assert len(person) == 1 or person["day_count"].min() >= trends.SPELL_DAYS
    assert (spells["mean_weight_lbs"] > 60).all()
