from datetime import datetime

import pytest

from spendloom.cli import build_parser, run
from spendloom.sources.extracts import read_extract
from spendloom.sources.tables import Table
from tests.support import make_invoice, rows

LINES = [make_invoice("A", 50), make_invoice("B", 30), make_invoice("C", 20)]


def test_job_accepts_sql_source_and_job_specific_options(spark, sources, tmp_path):
    query = f"SELECT * FROM parquet.`{sources(spend_raw=LINES)}/spend_raw.parquet` WHERE total_spend <> '30'"
    command = [
        "spend_facts",
        "--source",
        f"spend_raw=sql:{query}",
        "--threshold",
        "100",
        "--target",
        str(tmp_path),
    ]
    run(spark, build_parser().parse_args(command))
    assert rows(Table(spark, tmp_path).read(), "supplier_name_normalized") == [
        ("A",),
        ("C",),
    ]


def test_report_is_published_and_exported(spark, sources, tmp_path):
    output_args = [
        "--target",
        f"{tmp_path}/table",
        "--export",
        f"csv:{tmp_path}/files",
        "--view",
        "markets",
    ]
    command = [
        "market_concentration",
        "--sources",
        sources(spend_raw=LINES),
        *output_args,
    ]
    run(spark, build_parser().parse_args(command))
    assert rows(spark.table("markets"), "top_supplier", "top_share") == [("A", 0.5)]
    assert rows(
        read_extract(spark, f"{tmp_path}/files"), "top_supplier", "top_share"
    ) == [("A", "0.5")]


def test_options_are_parsed_to_parameter_types():
    parse = build_parser().parse_args
    assert parse(["scorecard_changes", "--since", "2023-05-01"]).since == datetime(
        2023, 5, 1
    )
    assert parse(["supplier_scorecard", "--no-letters-only"]).letters_only is False


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["--help"])
    assert "stream_po_bursts" in capsys.readouterr().out
