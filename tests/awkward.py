"""A small test warehouse of edge-case data. All names, people and addresses are synthetic.

Values are sampled from short lists to produce key collisions, tied totals and duplicate rows. One supplier accounts
for a third of the names.
"""

import random
from datetime import datetime, timedelta

from spendloom.functions.dimensions import TAXONOMY
from spendloom.plans.inputs import PASSING_FLAG_VALUES

NAMES = [
    "Acme",
    "ACME",
    "acme ltd",
    "Acme Ltd.",
    "Bolt Works",
    "Bolt  Works",
    "Bolt Worsk",
    "Cog Supply",
    "Dyna",
    "Echo",
    "Flux",
    "Gale",
    "Halo",
    "Iris",
    "Jade",
    "Kiln",
    "Loom Fibre Holdings",
    "Loom Fibre Holding",
    "",
    " ",
    "UNKNOWN",
    "Dummy co",
    "Contest Suppliers",
    "12345",
    "3M",
    "Zoë",
    "Ｚulu",
    "\U0001d419eta",
    'A, "B"',
]
DIMENSION_VALUES = [
    "North",
    "North",
    "North",
    "South",
    "South",
    "",
    " ",
    "UNAVAILABLE",
    "ALL",
    None,
]
AMOUNTS = [
    "100",
    "100",
    "100.00",
    "250.5",
    " 40 ",
    "1.25E+03",
    "9000",
    "-100",
    "0",
    "0.0000005",
    "n/a",
    "",
    "12d",
    None,
]
CURRENCIES = ["USD", "EUR", "EUR", "EUR", "GBP", "CHF", "usd", "", None]
STATUSES = [0, 0, 0, 1, 1, 1, 2, -1, None]

# Month ends at several times of day, a leap day, both New York DST transitions, and gaps of exactly a day or week.
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        *(
            "2021-01-05 00:00",
            "2021-01-05 13:00",
            "2021-01-31 00:00",
            "2021-01-31 12:00",
            "2021-02-04 00:00",
        ),
        *(
            "2022-01-05 13:00",
            "2022-03-06 02:30",
            "2022-03-12 02:30",
            "2022-03-13 02:30",
            "2022-03-14 02:30:00.000001",
        ),
        *(
            "2022-11-01 01:30",
            "2022-11-06 01:30",
            "2022-11-08 01:30",
            "2023-10-01 00:00",
            "2024-02-29 23:00",
        ),
    )
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    supplier_names = [*NAMES, None, *["Acme"] * (len(NAMES) // 2)]
    client_ids = ["1", "1", "2", "02", "", None]
    project_ids = [*map(str, range(24)), *["0"] * 10, "01", None]
    nullable_timestamps = [*TIMESTAMPS, None]
    usd_amounts = ["1000", "1000", "250.123456789", "40", "0", "-5", None]

    def generate_rows(num_rows: int, **column_values: list) -> list[dict]:
        column_values.setdefault("loaded_at", TIMESTAMPS)
        base_rows = [
            {column: rng.choice(values) for column, values in column_values.items()}
            for _ in range(num_rows)
        ]
        delays = (timedelta(days=rng.choice([0, 7, 400])) for _ in base_rows)
        return base_rows + [
            row | {"loaded_at": row["loaded_at"] + delay}
            for row, delay in zip(base_rows[::8], delays)
        ]

    requisition_values = {
        "clientid": client_ids,
        "pr_number": [*(f"R{number}" for number in range(12)), "", None],
        "supplier_name_original": supplier_names,
        "region": DIMENSION_VALUES,
        "country": DIMENSION_VALUES,
        "value_pr_usd": [10.0, 10.0, 20.0, 0.1, -0.0, 0.0, -3.5, float("nan"), None],
        "pr_completion_date": nullable_timestamps,
    }
    return {
        "spend_raw": generate_rows(
            600,
            customer_party_id=client_ids,
            normalized_supplier_name=supplier_names,
            total_spend=AMOUNTS,
            location_region=DIMENSION_VALUES,
            location_country=DIMENSION_VALUES,
            practice_l1_2022=DIMENSION_VALUES,
            category_l2_2022=DIMENSION_VALUES,
            subcategory_l3_2022=DIMENSION_VALUES,
            invoice_number=[*(f"I{number}" for number in range(30)), None],
            invoice_date=[value and value.date() for value in nullable_timestamps],
            **{
                flag: [*[passing_value] * 30, passing_value.lower(), None]
                for flag, passing_value in PASSING_FLAG_VALUES.items()
            },
        ),
        "po_lines": generate_rows(
            500,
            clientid=[1, 1, 2, None],
            po_number=["P1", "P1", "P2", "P3", "", None],
            line_number=[1, 2, 3, None],
            supplier_name_original=supplier_names,
            region=["North", "North", "North", "", None],
            country=["North", "North", "North", "North", " ", "", None],
            po_created_date=nullable_timestamps,
            line_currency=CURRENCIES,
            value_po=["100", "100", "100", "12.34", "0", "-100", None],
            po_date=nullable_timestamps,
        ),
        "fx_rates": generate_rows(
            24,
            from_cur=["EUR", "EUR", "GBP", "USD", "", None],
            effdt=nullable_timestamps,
            rate_mult=["1.1", "1.25", "0", None],
        )
        + generate_rows(1, from_cur=["CHF"], rate_mult=["0.9"]),
        "pr_header": generate_rows(
            80, supplier_id=["V1", "V2", "", None], **requisition_values
        ),
        "pr_detail": generate_rows(140, **requisition_values),
        "s2c_summary": generate_rows(
            40,
            projectid=project_ids,
            clientid=client_ids,
            project_status=["Completed", "Completed", "Cancelled", None],
            project_type=["Tender", "Tender", "", None],
            region=[*DIMENSION_VALUES, "North;South"],
            country=[*DIMENSION_VALUES, ";"],
            practice=DIMENSION_VALUES,
            category=DIMENSION_VALUES,
            sub_category=DIMENSION_VALUES,
            total_spend_project_usd=["1000", "1000", "5", None],
            addressable_spend_usd=usd_amounts,
        ),
        "s2c_detail": generate_rows(
            160,
            projectid=project_ids,
            orig_supplier_name=supplier_names,
            incumbent_status=STATUSES,
            preferred_status=STATUSES,
            rfp_invite_status=STATUSES,
            participated_status=STATUSES,
            award_status=STATUSES,
            award_reason=["Best\nprice", "", None],
            total_awarded_spend_usd=usd_amounts,
            project_savings_usd=[
                "10",
                "10",
                "40",
                "99.000000001",
                "2000",
                "0",
                "-5",
                None,
                None,
            ],
        ),
        "s2c_contact": generate_rows(
            40,
            projectid=project_ids,
            supplier_contact_name=["Ann", "Bo", "", None],
            supplier_contact_email=[
                *(f"{local_part}@acme.example" for local_part in "abcdeÉé"),
                " A@Acme.example ",
                " ",
                None,
            ],
        ),
        "supplier_aliases": generate_rows(
            22, org_name=[*NAMES, None], org_name_variation=[*NAMES, None]
        ),
        "supplier_master": [
            {
                "supplier_name_normalized": name,
                **{level: rng.choice(DIMENSION_VALUES) for level in TAXONOMY},
            }
            for name in [*rng.sample(NAMES, 18), "Idle Company"]
        ],
    }
