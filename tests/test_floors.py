"""Tests for volume checks, which reject a new table version whose totals drop by more than a threshold."""

import pytest

from spendloom.jobs import refresh_catalog, refresh_warehouse
from spendloom.sources.expectations import (
    DataQualityError,
    VolumeCheck,
    read_totals,
    validate_and_replace,
)
from spendloom.sources.tables import Table
from tests.support import make_invoice, rows


def test_totals_are_compared_with_last_accepted_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    checks = [VolumeCheck("lines", "sum(1)", 25), VolumeCheck("credits", "-sum(id)", 0)]

    def replace(num_rows):
        validate_and_replace(table, spark.range(num_rows), [], "id", floors=checks)

    table.replace(spark.range(1000))
    replace(100)  # Passes because the previous version has no recorded totals.
    replace(75)
    for num_rows in (56, 56, 0):
        with pytest.raises(
            DataQualityError,
            match=f"lines fell from 75 to {num_rows}, by more than 25%$",
        ):
            replace(num_rows)
    assert table.read().count() == 75
    replace(200)
    assert read_totals(table) == {"lines": 200, "credits": -19900}


def test_catalog_is_unchanged_when_outlier_invoice_empties_pareto_selection(
    spark, sources, tmp_path
):
    baseline = [
        make_invoice("Alpha", 50),
        make_invoice("Beta", 30),
        make_invoice("Gamma", 20),
    ]
    options = {"target": str(tmp_path), "namespace": "guarded", "max_fall": 50}
    refresh_catalog(spark, sources(spend_raw=baseline), **options)
    with pytest.raises(DataQualityError, match="invoice_lines fell from 2 to 0"):
        refresh_catalog(
            spark,
            sources(spend_raw=[*baseline, make_invoice("Gamma", 2000)]),
            **options,
        )
    assert rows(spark.table("guarded.supplier_scorecard"), "total_spend") == [
        (30,),
        (50,),
    ]
    assert spark.table("guarded.spend_facts").count() == 2


def test_refresh_warehouse_rejects_volume_check_without_target(spark, sources):
    with pytest.raises(ValueError, match="needs a target"):
        refresh_warehouse(spark, sources(), max_fall=10)
