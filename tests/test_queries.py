"""Every plan with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from textkv.plans.catalog import PLANS
from textkv.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_plan_matches_reference_sql(spark, sf001, name):
    assert_same(PLANS[name](spark, sf001), sf001, SQL[name])


def test_blank_counter_equals_per_file_sum(spark, sf001):
    df = PLANS["blank_line_count"](spark, sf001)
    total = sum(r.empty_lines for r in df.collect())
    assert df.blank_lines_observation.get["empty_lines"] == total


def test_word_count_job_reports_blank_lines(spark, sf001):
    back = PLANS["file_word_count"](spark, sf001)
    blank = sum(r.empty_lines for r in PLANS["blank_line_count"](spark, sf001).collect())
    assert back.empty_lines == blank > 0


@pytest.mark.parametrize("name", ["daily_sales_per_person", "daily_line_volume",
                                  "late_sales_report",
                                  "approx_distinct_sellers_daily"])
def test_days_are_utc_in_any_session_zone(spark, sf001, name):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = PLANS[name](spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    day_cols = [c for c in PLANS[name](spark, sf001).columns if c == "day"]
    assert day_cols
    utc = PLANS[name](spark, sf001).collect()
    if name in SQL:
        assert sorted(map(tuple, shifted)) == sorted(map(tuple, utc))
    else:
        assert sorted(r.day for r in shifted) == sorted(r.day for r in utc)
