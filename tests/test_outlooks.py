"""Load outlooks, capacity and the name crosswalk on invented rows with results worked out by hand."""

import random

import pytest

from voltaframe.operators.fuzzy import lcs_ratio
from voltaframe.plans.capacity import load_pockets, plant_capacity_factors, supply_margin_outlook
from voltaframe.plans.forecasts import load_outlook
from voltaframe.plans.resources import plant_crosswalk
from voltaframe.sources.schemas import PLANT_CAPACITY, PLANTS, RESOURCE_UNITS

FORECASTS = "publication_year int, zone_name string, year int, month int, peak_mw double, energy_gwh double"


def months(vintage, year, gwh, missing=None, peak=10.0):
    return [(vintage, "COMED", year, m, peak + m, None if m == missing else gwh) for m in range(1, 13)]


def test_outlook_skips_vintages_without_a_full_year(spark):
    rows = (months(2016, 2020, 1.0) + months(2016, 2021, 2.0) + months(2017, 2020, 3.0, missing=5) + months(2018, 2020, 4.0)
            + months(2018, 2022, 5.0) + months(2019, 2020, 0.0)[:11] + [(2018, "COMED", 2020, 13, 99.0, 99.0)])
    got = {(r["publication_year"], r["year"]): tuple(r)[3:] for r in load_outlook(spark.createDataFrame(rows, FORECASTS)).collect()}
    assert got == {(2016, 2020): (12.0, 22.0, None, None), (2016, 2021): (24.0, 22.0, 2.0, None), (2017, 2020): (None, 22.0, None, None),
                   (2018, 2020): (48.0, 22.0, None, 4.0), (2018, 2022): (60.0, 22.0, None, None), (2019, 2020): (None, 21.0, None, None)}


def test_supply_margin_uses_the_newest_report_for_later_years(spark):
    outlook = load_outlook(spark.createDataFrame(months(2020, 2023, 1.0) + months(2020, 2030, 1.0) + months(2020, 2001, 1.0), FORECASTS))
    plants = spark.createDataFrame([{"plant_id_eia": i, "state": s, "county": c} for i, s, c in
                                    [(1, "IL", "Cook"), (2, "IL", "cook"), (3, "WI", "Cook"), (4, "IL", "Will")]], PLANTS)
    capacity = spark.createDataFrame([(1, 2023, 30.0), (2, 2023, 500.0), (3, 2023, 500.0), (4, 2023, None), (4, 2024, 11.0)], PLANT_CAPACITY)
    got = {r["year"]: tuple(r)[2:] for r in supply_margin_outlook(outlook, plants, capacity).collect()}
    assert got == {2023: (22.0, 2023, 30.0, 8.0, pytest.approx(8 / 22)), 2030: (22.0, 2024, 11.0, -11.0, -0.5),
                   2001: (22.0, 2001, None, None, None)}


def test_capacity_factors(spark):
    rows = spark.sql("select * from values (1L, date'2024-02-01', 29 * 24.0D), (1L, date'2025-01-01', 5.0D), (2L, date'2024-02-01', 1.0D) "
                     "as t(plant_id_eia, report_month_start, net_generation_mwh)")
    capacity = spark.createDataFrame([(1, 2024, 2.0), (2, 2024, 0.0)], PLANT_CAPACITY)
    got = {(r[0], r[1].year): tuple(r)[3:] for r in plant_capacity_factors(rows, capacity).collect()}
    assert got == {(1, 2024): (2.0, 0.5), (1, 2025): (None, None), (2, 2024): (0.0, None)}


def test_crosswalk_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    words = ["Braidwood", "BYRON", "Elwood", "Lee County", "Aurora", "Rockford", "Crete"]

    def misspelt(name):
        at = rng.randrange(len(name))
        return name[:at] + rng.choice(["", "X", name[at] * 2]) + name[at + 1:]

    units = [(year, "COMED", i, f"{misspelt(rng.choice(words)).upper()} {i % 4} CT") for year in (2020, 2021) for i in range(25)]
    units += [(2020, "COMED", 90, "5 CT"), (2020, "COMED", 91, None), (2020, "Other", 92, "BYRON"), (2021, "COMED", 93, "Byron"), (2021, "COMED", 94, "BYRON 2")]
    plants = [(i, rng.choice([w, misspelt(w), w.upper()]), rng.choice(["IL", "IL", "il"])) for i, w in enumerate(words * 4)]
    plants += [(100, None, "IL"), (101, "", "IL"), (102, "BYRON", "IL"), (103, "Byron", "IL")]
    got = plant_crosswalk(spark.createDataFrame(units, RESOURCE_UNITS), spark.createDataFrame(
        [{"plant_id_eia": i, "plant_name_eia": n, "state": s} for i, n, s in plants], PLANTS)).collect()

    def short(unit):
        return " ".join([w for w in unit.split() if len(w) >= 3 and not any(c.isdigit() for c in w)][:3])

    want = set()
    for year, name in {(y, short(u)) for y, z, _, u in units if z == "COMED" and u is not None}:
        best = min((-lcs_ratio(name, n.upper()), i, n) for i, n, s in plants if s == "IL" and n is not None)
        want.add((year, name, *((best[1], best[2], -best[0]) if -best[0] > 80 else (None, None, None))))
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r["plant_id_eia"] is None for r in got) and any(r["similarity"] == 100 for r in got)


def test_load_pockets_count_each_plant_once(spark):
    # 0.1 degrees of latitude are 6.9 miles: three sites form a chain whose ends lie 13.8 miles apart
    centers = [("A", "1 Elm", 40.0, -88.0), ("A", "1 Elm", 40.0, -88.0), ("B", None, 40.1, -88.0), ("B", None, 40.2, -88.0),
               ("C", "x", 40.2, -88.0), ("D", "y", 45.0, -88.0), ("E", "z", None, -88.0), ("F", "z", 50.0, None)]
    plants = spark.createDataFrame([{"plant_id_eia": i, "latitude": lat, "longitude": lon} for i, lat, lon in
                                    [(1, 40.1, -88.0), (2, 40.5, -88.0), (3, 39.6, -88.0), (4, None, -88.0), (5, 40.1, -88.1)]], PLANTS)
    capacity = spark.createDataFrame([(1, 2024, 7.0), (1, 2024, 7.0), (1, 2023, 99.0), (2, 2024, 5.0), (3, 2024, 50.0), (5, 2024, None)],
                                     PLANT_CAPACITY)
    got = load_pockets(spark.createDataFrame(centers, "name string, address string, latitude double, longitude double"), plants, capacity)
    assert sorted(map(tuple, got.collect())) == [(40.0, -88.0, 3, 3, 3, 12.0), (45.0, -88.0, 1, 1, 0, 0.0)]
