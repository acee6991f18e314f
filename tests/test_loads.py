from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from spendloom import jobs
from spendloom.loads.batches import Load, LoadLog
from spendloom.loads.order_lines import CurrentOrderLines, MonthlyOrderLines
from spendloom.plans.inputs import union_requisitions
from spendloom.sources.extracts import read_extract, write_extract
from spendloom.sources.files import Folder
from spendloom.sources.readers import Feed, read_source
from spendloom.sources.tables import Table
from tests.support import assert_matches_specification, at, make_df, make_invoice, rows

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    "\n",
    "a\r\nb",
    "\r",
    "#",
    "null",
    "\\N",
    "\ufeff",
    "\0",
    "\t",
]

PR_HEADER_CSV = """clientid,pr_number,supplier_name_original,supplier_id,region,country,value_pr_usd,pr_completion_date
007,R1,"A, ""B"" ",V1,"",,NaN,2022-03-13 02:30:00.000001
"""
PR_LINE_CSV = """pr_completion_date,value_pr_usd,country,region,supplier_name_original,pr_number,clientid
{},1.5,C,R,A,R1,007
"""


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.text('",\\\r\n a'), min_size=30, max_size=50)
)
@example(EDGE_CASE_STRINGS)
def test_extracts_round_trip_arbitrary_strings(spark, tmp_path_factory, texts):
    schema = "one string, other string"
    folder = str(tmp_path_factory.mktemp("csv") / "extract")
    df = make_df(spark, schema, [*zip(texts, texts), *zip(texts, texts[1:])])
    write_extract(df, folder)
    assert rows(read_extract(spark, folder, schema)) == rows(df)


def test_unparseable_amounts_are_quarantined_and_bad_header_leaves_target_unchanged(
    spark, tmp_path
):
    lines = make_df(
        spark,
        "spend_raw",
        [
            make_invoice("A", " 1.5 "),
            make_invoice("B", "$5"),
            make_invoice("C", ""),
            make_invoice("D", None),
        ],
    )
    write_extract(lines, f"{tmp_path}/good")
    write_extract(lines.withColumnRenamed("total_spend", "amount"), f"{tmp_path}/bad")
    for _ in range(2):
        jobs.load_spend_extracts(spark, f"{tmp_path}/good", f"{tmp_path}/out")
    with pytest.raises(Exception, match="header"):
        jobs.load_spend_extracts(spark, f"{tmp_path}/bad", f"{tmp_path}/out")
    assert rows(
        Table(spark, f"{tmp_path}/out/loaded").read(), "total_spend", "spend"
    ) == [(None, None), (" 1.5 ", 1.5)]
    assert rows(Table(spark, f"{tmp_path}/out/quarantined").read(), "total_spend") == [
        ("",),
        ("$5",),
    ]


def test_malformed_timestamp_leaves_requisitions_unchanged(spark, tmp_path):
    # The second line-item file is deliberately malformed.
    files = {
        "headers": PR_HEADER_CSV,
        "good": PR_LINE_CSV.format(""),
        "bad": PR_LINE_CSV.format("2022-13-45 00:00"),
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    jobs.load_requisition_extracts(
        spark, f"{tmp_path}/headers", f"{tmp_path}/good", f"{tmp_path}/out"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        jobs.load_requisition_extracts(
            spark, f"{tmp_path}/headers", f"{tmp_path}/bad", f"{tmp_path}/out"
        )
    assert rows(Table(spark, f"{tmp_path}/out").read()) == [
        ("detail", "007", "R1", "A", None, "R", "C", 1.5, None),
        (
            "header",
            "007",
            "R1",
            'A, "B" ',
            "V1",
            "",
            None,
            None,
            at("2022-03-13 02:30:00.000001"),
        ),
    ]


def test_order_line_upserts_are_order_independent_and_idempotent(
    spark, awkward, tmp_path
):
    lines = read_source(spark, awkward, "po_lines")
    current = CurrentOrderLines(spark, str(tmp_path))
    for load in LoadLog(spark, f"{tmp_path}/log").pending(Feed(lines))[::-1] * 2:
        current.merge(load)
    assert_matches_specification(current.lines.read(), awkward, "po_lines_upsert")
    assert rows(current.quarantine.read()) == [
        row for row in rows(lines) if None in row[:3]
    ]


def test_backdated_status_splits_project_version(spark, sources, tmp_path):
    def update_history(*updates):
        summaries = [
            {"projectid": "1", "loaded_at": day, "project_status": status}
            for day, status in updates
        ]
        result = jobs.project_status_history(
            spark, sources(s2c_summary=summaries), str(tmp_path)
        )
        return [
            (valid_from.month, valid_to and valid_to.month, status)
            for _, valid_from, valid_to, status, _ in rows(result)
        ]

    assert update_history(("2022-01-01", "Open"), ("2022-03-01", "Open")) == [
        (1, None, "Open")
    ]
    assert update_history(("2022-02-01", "On Hold")) == [
        (1, 2, "Open"),
        (2, 3, "On Hold"),
        (3, None, "Open"),
    ]
    # Ties on load timestamp resolve to the lexicographically greatest status.
    assert update_history(("2022-02-01", "Open")) == [(1, None, "Open")]


def test_backdated_invoices_restate_subsequent_years(spark, sources, tmp_path):
    def run_incremental_cut(*lines):
        invoices = [
            make_invoice(name, amount, loaded_at=f"{year}-06-01")
            for year, name, amount in lines
        ]
        return rows(
            jobs.spend_cut_incremental(
                spark, sources(spend_raw=invoices), str(tmp_path)
            )
        )

    first = run_incremental_cut((2022, "A", 80), (2022, "B", 20), (2023, "B", 300))
    assert first == [
        (2022, "A", "entered", 80),
        (2023, "A", "left", 80),
        (2023, "B", "entered", 320),
    ]
    assert run_incremental_cut((2021, "B", 400), (2021, "A", 100)) == [
        (2021, "B", "entered", 400)
    ]


def test_edge_case_invoices_and_requisitions_round_trip_through_extracts(
    spark, awkward, tmp_path
):
    invoices, headers, lines = (
        read_source(spark, awkward, name)
        for name in ("spend_raw", "pr_header", "pr_detail")
    )
    write_extract(invoices, f"{tmp_path}/spend")
    write_extract(headers.drop("loaded_at"), f"{tmp_path}/headers")
    write_extract(
        lines.select(lines.columns[::-1]).drop("loaded_at"), f"{tmp_path}/lines"
    )
    assert rows(
        jobs.load_spend_extracts(spark, f"{tmp_path}/spend"), *invoices.columns
    ) == rows(invoices)
    loaded = jobs.load_requisition_extracts(
        spark, f"{tmp_path}/headers", f"{tmp_path}/lines"
    )
    assert rows(loaded) == rows(union_requisitions(headers, lines), *loaded.columns)


def test_supplier_master_merge_is_idempotent(spark, awkward, tmp_path):
    first = rows(jobs.supplier_master_merge(spark, awkward, str(tmp_path)))
    versions = set(tmp_path.iterdir())
    assert rows(jobs.supplier_master_merge(spark, awkward, str(tmp_path))) == first
    assert set(tmp_path.iterdir()) == versions


def test_supplier_master_merge_applies_inserts_updates_and_deletes(
    spark, sources, tmp_path
):
    def run_merge(**practices):
        master = [(name, practice, "c", "s") for name, practice in practices.items()]
        lines = [
            make_invoice(
                name,
                1,
                practice_l1_2022="P",
                category_l2_2022="c",
                subcategory_l3_2022="s",
            )
            for name in "AB"
        ]
        result = jobs.supplier_master_merge(
            spark, sources(supplier_master=master, spend_raw=lines), str(tmp_path)
        )
        return rows(result, "supplier_name_normalized", "practice", "merge_action")

    assert run_merge(A=None) == [("A", "P", "updated"), ("B", "P", "inserted")]
    assert run_merge(A="own", B="", C="new") == [
        ("A", "own", "kept"),
        ("B", "P", "updated"),
        ("C", "new", "kept"),
    ]
    assert run_merge(A="own") == [("A", "own", "kept"), ("B", "P", "inserted")]


def test_late_load_writes_only_affected_months_and_is_idempotent(spark, tmp_path):
    def make_load(label, *dates):
        return Load(
            label,
            make_df(spark, "po_lines", [{"po_created_date": date} for date in dates]),
        )

    def get_file_mtimes():
        return {
            file: file.stat().st_mtime_ns for file in Path(tmp_path).rglob("*.parquet")
        }

    table = MonthlyOrderLines(spark, str(tmp_path))
    table.add(make_load("initial", "2022-01-05", "2022-02-05"))
    before = get_file_mtimes()
    late_load = make_load("late", "2022-02-06", "2022-02-06", None)
    with pytest.MonkeyPatch.context() as patch:
        # Simulate a failure just before the job writes its commit marker.
        patch.setattr(Folder, "touch", lambda *_: None)
        table.add(late_load)
    assert rows(table.read(), "load") == [("initial",)] * 2
    for _ in range(2):
        table.add(late_load)

    assert before.items() <= get_file_mtimes().items()
    assert rows(table.read(), "order_month") == [
        ("2022-01",),
        *[("2022-02",)] * 3,
        ("undated",),
    ]
