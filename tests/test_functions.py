"""Tests that compare column expressions with plain Python results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from plantilla.functions.cells import get_cell_error, parse_cell
from plantilla.functions.dates import completed_years, working_days
from plantilla.model.schema import Field, text

# Synthetic cell inputs, each mapped to its expected parsed value or error code.
CELL_CAST_CASES = {
    Field("cell", "date"): {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            ["", "2023-02-29", "2024-3-7", "0000-01-01", "2024-01-01\n"], "unreadable"
        ),
    },
    Field("cell", "boolean"): {
        " tRUE": True,
        "false": False,
        **dict.fromkeys(["yes", "1", "falſe", "\ttrue"], "unreadable"),
    },
    Field("cell", "bigint"): {
        "0" * 30 + "7": 7,
        str(-(2**63)): -(2**63),
        str(2**63): "overflow",
        **dict.fromkeys(["+1", "1.0", "٣", "-"], "unreadable"),
    },
    Field("cell", "decimal(3,2)"): {
        "0.995": Decimal(1),
        "-2.345": Decimal("-2.35"),
        "9.994" + "9" * 60: Decimal("9.99"),
        **dict.fromkeys(["9.995", "-10", "1" * 60], "overflow"),
        **dict.fromkeys(["3,5", "3e0", ".5", "5.", "NaN"], "unreadable"),
    },
    text("cell", 3): {
        "": "",
        "abc   ": "abc   ",
        "😀😀😀": "😀😀😀",
        " abc": "too_long",
    },
}


@pytest.mark.parametrize("field", CELL_CAST_CASES, ids=lambda field: field.type)
def test_cell_parsing_enforces_strict_formats(spark, field):
    expected = CELL_CAST_CASES[field] | {None: None}
    cells_df = spark.createDataFrame([(cell,) for cell in expected], "cell string")
    parsed_rows = cells_df.select(
        "cell", get_cell_error(field), parse_cell(field)
    ).collect()
    assert {cell: error or value for cell, error, value in parsed_rows} == expected


def test_working_days_matches_weekday_count(spark):
    days = [date(2023, 12, 20) + timedelta(offset) for offset in range(25)]
    periods_df = spark.createDataFrame(
        [(a, b) for a in days for b in days], "first date, last date"
    )
    for start, end, actual in periods_df.withColumn(
        "n", working_days("first", "last")
    ).collect():
        assert actual == sum(start <= day <= end and day.weekday() < 5 for day in days)


def test_completed_years_increments_on_birthday(spark):
    birth_dates = [(date(2000, 2, 28),), (date(2000, 2, 29),), (date(2000, 3, 1),)]
    people_df = spark.createDataFrame(birth_dates, "born date")
    ages_df = people_df.select(completed_years("born", date(2023, 2, 28)))
    assert [age for (age,) in ages_df.collect()] == [23, 22, 22]
