"""Data quality checks detect injected errors."""

from __future__ import annotations

from skyledger.operators.checks import audit_ranges
from skyledger.operators.series import DailySeries
from skyledger.queries.quality import check_dry_spell
from skyledger.schemas import CODES_SCHEMA, METRICS_SCHEMA, RAW_SCHEMA, SUMMARY_SCHEMA
from tests.support import (
    make_date,
    create_df,
    make_raw_row,
    collect_sorted_values,
    write_inputs,
)


def test_computed_dry_spells_pass_quality_check(spark, data_dir):
    assert check_dry_spell(spark, data_dir).isEmpty()


def test_dry_spell_check_reports_streak_that_does_not_reset(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        DailySeries, "streak", lambda self, condition, running_count: running_count
    )
    rows = [
        make_raw_row("A", day, precipitation_mm=amount)
        for day, amount in enumerate((5, 0, 5))
    ]
    violations_df = check_dry_spell(spark, write_inputs(tmp_path, weather_daily=rows))
    assert collect_sorted_values(
        violations_df, "date", "is_wet_day", "dry_spell_length_days"
    ) == [(make_date(2), True, 1)]


def test_range_audit_reports_missing_rows_duplicates_and_empty_ranges(spark):
    days_by_city = {"right": (1, 2, 3, 9), "few": (2,), "many": (2, 2, 3)}
    raw_df = create_df(
        spark,
        RAW_SCHEMA,
        [
            make_raw_row(city, day)
            for city, days in days_by_city.items()
            for day in days
        ],
    )
    ranges_df = spark.createDataFrame(
        [(city, make_date(2), make_date(3)) for city in (*days_by_city, "none")],
        "city string, first_date date, last_date date",
    )
    audit_df = audit_ranges(raw_df.limit(0), raw_df, ranges_df, "city").select(
        "*", "repeated.copies"
    )
    actual = collect_sorted_values(audit_df, "city", "rows_after", "copies")
    assert actual == [
        ("few", 1, None),
        ("many", 3, 2),
        ("none", 0, None),
        ("right", 2, None),
    ]
