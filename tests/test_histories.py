"""Unbroken periods against a plain loop, and the jobs built on them."""

import datetime as dt
import random

from voltaframe.operators.runs import calendar_of, unbroken_runs
from voltaframe.plans.histories import data_center_history, plant_operating_periods
from voltaframe.plans.staging import plant_months
from voltaframe.sources.schemas import DATA_CENTER_SNAPSHOTS, GENERATION_FUEL, GENERATION_FUEL_NUCLEAR


def runs_by_loop(present: set[tuple], points: list) -> list[tuple]:
    out = []
    for key in {k for k, _ in present}:
        run = []
        for i, point in enumerate([*points, None]):
            if (key, point) in present:
                run.append(point)
            elif run:
                out.append((key, run[0], run[-1], len(run), point))
                run = []
    return sorted(out, key=str)


def test_runs_match_a_plain_loop(spark):
    rng = random.Random(8)
    points = sorted(rng.sample(range(1000), 40))
    present = {(rng.choice([None, "a", "b", "c"]), p) for p in rng.choices(points, k=130)}
    calendar = calendar_of(spark.createDataFrame([(p,) for p in points] * 2 + [(None,)], "p int"), "p")
    got = unbroken_runs(spark.createDataFrame(list(present), "k string, p int"), calendar, ["k"], "p")
    assert sorted((tuple(r) for r in got.collect()), key=str) == runs_by_loop(present, points)


def generation(spark, rows, schema=GENERATION_FUEL):
    return spark.createDataFrame([{"plant_id_eia": p, "report_date": dt.date(*d), "net_generation_mwh": mwh} for p, d, mwh in rows], schema)


def test_operating_periods(spark):
    # March was reported by nobody; plant 2 reports without generating in February
    regular = generation(spark, [(1, (2024, 1, 1), 5.0), (1, (2024, 1, 15), 1.0), (1, (2024, 2, 1), 5.0), (1, (2024, 4, 1), 4.0),
                                 (2, (2024, 1, 1), 3.0), (2, (2024, 2, 1), 0.0), (2, (2024, 4, 1), -2.0), (2, (2024, 5, 1), None),
                                 (3, (2024, 2, 1), 0.0)])
    nuclear = generation(spark, [(2, (2024, 4, 1), 7.0), (4, (2024, 5, 1), 9.0)], GENERATION_FUEL_NUCLEAR)

    def month(m):
        return dt.date(2024, m, 1)

    got = plant_operating_periods(plant_months(regular, nuclear)).collect()
    assert sorted(map(tuple, got)) == [(1, month(1), month(4), 3, 15.0, False), (2, month(1), month(1), 1, 3.0, False),
                                       (2, month(4), month(4), 1, 7.0, False), (4, month(5), month(5), 1, 9.0, True)]
    assert plant_operating_periods(plant_months(regular.limit(0), nuclear.limit(0))).count() == 0


def test_data_center_that_vanishes_and_returns(spark):
    t = [dt.datetime(2025, 9, d) for d in range(1, 5)]
    rows = [(t[0], "A", None, 1.0, 1.0), (t[0], "A", None, 2.0, 2.0), (t[1], "B", "x", None, None), (t[2], "A", None, None, None),
            (t[2], "B", "x", None, None), (t[3], "A", None, None, None), (t[3], "A", "y", None, None)]
    got = data_center_history(spark.createDataFrame(rows, DATA_CENTER_SNAPSHOTS)).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted([
        ("A", None, t[0], t[0], 1, t[1]), ("A", None, t[2], t[3], 2, None), ("A", "y", t[3], t[3], 1, None),
        ("B", "x", t[1], t[2], 2, t[3])], key=str)
