"""Actual against forecast on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from voltaframe.plans import forecasts as f

JAN, MID_JAN, FEB = dt.date(2020, 1, 1), dt.date(2020, 1, 15), dt.date(2020, 2, 1)


@pytest.fixture
def compared(spark):
    summary = spark.createDataFrame(
        [(JAN, "IL", "Cook", 3000.0), (JAN, "IL", "Lake", 1000.0), (JAN, "IL", "cook", 9.0), (JAN, "WI", "Lake", 9.0),
         (MID_JAN, "IL", "Will", 500.0)], "report_date date, state string, county string, total_net_generation_mwh double")
    rows = spark.createDataFrame(
        [(2016, "COMED", 2020, 1, 5.0), (2016, "COMED", 2020, 1, 8.0), (2018, "COMED", 2020, 1, 6.0),
         (2016, "COMED", 2020, 13, 7.0), (2017, "COMED", 2020, 1, None), (2015, "COMED", 2020, 2, 4.0),
         (2016, "OTHER", 2020, 1, 9.0), (2016, "COMED", 2031, 1, 9.0)],
        "publication_year int, zone_name string, year int, month int, energy_gwh double")
    return f.actual_vs_forecast(summary, rows)


def test_actual_vs_forecast(compared):
    # both actual dates of January stand beside the same forecasts; February has an unlisted vintage only
    got = sorted(tuple(r)[:7] for r in compared.collect())
    assert got == [(JAN, 2020, 1, 4.0, 8.0, None, 6.0), (MID_JAN, 2020, 1, 0.5, 8.0, None, 6.0), (FEB, 2020, 2, None, None, None, None)]


def test_served_and_error_by_horizon(compared):
    served = [tuple(r)[:5] for r in f.serve_actual_vs_forecast(compared).collect()]
    assert [r[1:] for r in served] == [(2020, 1, 4.0, 8.0), (2020, 1, 0.5, 8.0), (2020, 2, None, None)]
    assert [r[0][:10] for r in served] == ["2020-01-01", "2020-01-15", "2020-02-01"]
    errors = {(r[0], r[1]): tuple(r)[2:] for r in f.error_by_horizon(compared).collect()}
    # |4 - 8| / 4 = 1 and |0.5 - 8| / 0.5 = 15; |4 - 6| / 4 = 0.5 and |0.5 - 6| / 0.5 = 11
    assert errors == {("forecast_2016", 4): (2, 8.0), ("forecast_2018", 2): (2, 5.75)}
