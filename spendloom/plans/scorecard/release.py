"""Data quality checks that run before a scorecard is published."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from spendloom.columns import NAME
from spendloom.plans.scorecard.keys import KEY
from spendloom.sources.expectations import (
    BLOCK,
    WARN,
    WITHHOLD,
    VolumeCheck,
    Rule,
    validate_and_replace,
)
from spendloom.sources.tables import Table

# Maps each measure summed from doubles to the inputs that can make it infinite or NaN.
FLOATING_MEASURES = {
    "total_spend": "spend in spend_facts",
    "average_spend_per_client_num": "spend in spend_facts",
    "total_po_value_num_p2p": "value_po or value_po_converted in po_facts",
    "total_pr_value_num_p2p": "value_pr_usd in pr_header or pr_detail",
    "cumulative_spend": "the four totals",
}

# Unusual but valid values that scorecard consumers may want to know about.
WARNING_RULES = (
    Rule(
        "negative_spend",
        WARN,
        "cumulative_spend < 0",
        "credits exceed all other spend under this key",
    ),
    Rule(
        "overclaimed_savings",
        WARN,
        "is_outlier",
        "the savings exceed the addressable spend",
    ),
    Rule(
        "uninvited_awards",
        WARN,
        "awarded_invited_supplier_percentage_s2c > 1",
        "awards exceed invitations",
    ),
)

# The volume each source contributes to the scorecard. A truncated extract lowers these, as does one mistyped invoice
# that gives its supplier over 90% of the spend. All are non-negative, so a drop cannot exceed `UNLIMITED_DROP_PCT`.
VOLUME_METRICS = {
    "scorecard_rows": "count(*)",
    "invoice_lines": "sum(spend_invoice_num)",
    "projects": "sum(number_of_projects_s2c)",
    "orders": "sum(total_po_num_p2p)",
    "requisitions": "sum(total_pr_num_p2p)",
}
UNLIMITED_DROP_PCT = 100.0


def build_release_rules(scorecard: DataFrame, strict: bool = False) -> list[Rule]:
    """Build the validation rules for publishing a scorecard.

    An infinite or NaN value in ``FLOATING_MEASURES`` is published as null, or blocks publication if ``strict`` is set.
    The other measures derive from decimals and counts, and null keys are filled upstream, so a violation in either
    always blocks publication.
    """
    non_finite_rules = (
        Rule(
            f"non_finite_{measure}",
            BLOCK if strict else WITHHOLD,
            _is_not_finite([measure]),
            f"the sum of {origin} is infinite or too large",
            measure,
        )
        for measure, origin in FLOATING_MEASURES.items()
    )
    other_cols = [
        name
        for name, dtype in scorecard.dtypes
        if dtype == "double" and name not in FLOATING_MEASURES
    ]
    return [
        Rule(
            "incomplete_key",
            BLOCK,
            " OR ".join(f"{name} IS NULL" for name in KEY),
            "a name or dimension is null",
        ),
        Rule(
            "non_finite_other",
            BLOCK,
            _is_not_finite(other_cols),
            "a count, ratio or sourcing amount is no number",
        ),
        *non_finite_rules,
        *WARNING_RULES,
    ]


def publish_scorecard(
    table: Table,
    scorecard: DataFrame,
    strict: bool = False,
    label: str | None = None,
    max_fall: float = UNLIMITED_DROP_PCT,
) -> None:
    """Validate an assembled scorecard against :func:`build_release_rules` and overwrite the table with it.

    The table is left unchanged if any of the ``VOLUME_METRICS`` would drop by more than ``max_fall`` percent.
    """
    volume_checks = [
        VolumeCheck(name, agg_expr, max_fall)
        for name, agg_expr in VOLUME_METRICS.items()
    ]
    validate_and_replace(
        table,
        scorecard,
        build_release_rules(scorecard, strict),
        NAME,
        label,
        volume_checks,
    )


def _is_not_finite(columns: Iterable[str]) -> str:
    """Return a SQL predicate that is true if any column is infinite or NaN (Spark orders NaN above infinity)."""
    return (
        f"greatest(0, {', '.join(f'abs({name})' for name in columns)}) >= double('inf')"
    )
