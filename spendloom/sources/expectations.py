"""Data quality checks that run during a write, before the new version is committed.

Rule violations are counted as observed metrics of the write, so validation needs no extra scan. Findings are logged
and stored with the version. A version that violates a blocking rule is not committed; readers still see the previous one.

Row-level rules cannot detect missing rows, so the write also collects aggregate totals for volume checks. These are
stored with the version too, and compared with the totals of the version being replaced.
"""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spendloom.sources.files import Folder
from spendloom.sources.tables import Table

log = logging.getLogger(__name__)

# Actions on a rule violation: publish the row unchanged, set the invalid value to null, or block the commit.
WARN = "warn"
WITHHOLD = "withhold"
BLOCK = "block"

FINDINGS_SCHEMA = (
    "rule string, action string, row_count bigint, example string, reason string"
)
_FINDINGS_FILE = "_findings.json"
_TOTALS_FILE = "_totals.json"


class Rule(NamedTuple):
    """A row-level rule. ``is_broken`` is a SQL predicate for violations; ``WITHHOLD`` sets their ``column`` to null."""

    name: str
    action: str
    is_broken: str
    reason: str
    column: str | None = None


class VolumeCheck(NamedTuple):
    """A check that the SQL aggregate ``total`` drops by at most ``max_fall`` percent between versions.

    Null is treated as 0. The check is skipped if the previous total is missing or not positive.
    """

    name: str
    total: str
    max_fall: float


class Finding(NamedTuple):
    rule: str
    action: str
    row_count: int
    example: str | None
    reason: str

    def __str__(self) -> str:
        return f"{self.rule} in {self.row_count} rows, such as {self.example!r} ({self.action}): {self.reason}"


class DataQualityError(ValueError):
    """Raised when a blocking rule or a volume check fails. The table is left unchanged."""


def nullify_invalid_values(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Replace values that violate a ``WITHHOLD`` rule with null."""
    withhold_rules = (rule for rule in rules if rule.action == WITHHOLD)
    return df.withColumns(
        {
            rule.column: F.expr(f"if({rule.is_broken}, NULL, {rule.column})")
            for rule in withhold_rules
        }
    )


def validate_and_replace(
    table: Table,
    df: DataFrame,
    rules: Sequence[Rule],
    example_col: str,
    label: str | None = None,
    floors: Sequence[VolumeCheck] = (),
) -> None:
    """Replace the table with ``df`` if it passes validation.

    A finding's example is the minimum ``example_col`` among the violating rows. Rejected data stays in its version
    folder for inspection. The volume checks in ``floors`` always compare against the last committed version, so a
    rejected version does not lower the baseline.
    """
    observation = Observation()
    rule_exprs = (
        f"struct(count_if({rule.is_broken}), min(if({rule.is_broken}, {example_col}, NULL)))"
        for rule in rules
    )
    volume_metrics = (
        F.expr(f"zeroifnull(double({check.total})) AS {check.name}") for check in floors
    )
    rule_metrics = (
        F.expr(f"{expr} AS {rule.name}") for rule, expr in zip(rules, rule_exprs)
    )
    observed_df = df.observe(observation, *rule_metrics, *volume_metrics)

    def validate_version(version_folder: Folder) -> None:
        metrics = observation.get
        findings = [
            Finding(rule.name, rule.action, *metrics[rule.name], rule.reason)
            for rule in rules
        ]
        version_folder.write(
            _FINDINGS_FILE,
            json.dumps([finding._asdict() for finding in findings], indent=1).encode(),
        )
        version_folder.write(
            _TOTALS_FILE,
            json.dumps({check.name: metrics[check.name] for check in floors}).encode(),
        )
        rule_violations = [finding for finding in findings if finding.row_count]
        volume_violations = _find_volume_violations(floors, read_totals(table), metrics)
        if errors := [
            *(str(finding) for finding in rule_violations if finding.action == BLOCK),
            *volume_violations,
        ]:
            raise DataQualityError(
                f"{version_folder.location} is not published: {'; '.join(errors)}"
            )
        for finding in rule_violations:
            log.log(
                logging.INFO if finding.action == WARN else logging.WARNING,
                "%s: %s",
                table.location,
                finding,
            )

    table.replace(nullify_invalid_values(observed_df, rules), label, validate_version)


def read_findings(table: Table) -> list[Finding]:
    """Return the validation findings for the table's current version, one per rule."""
    version_folder = Folder(table.spark, f"{table.location}/{table.latest().name}")
    return [
        Finding(**fields) for fields in json.loads(version_folder.read(_FINDINGS_FILE))
    ]


def read_totals(table: Table) -> dict[str, float]:
    """Return the current version's totals by volume check name, or an empty dict if there are none."""
    version_folder = (
        Folder(table.spark, f"{table.location}/{table.latest().name}")
        if table.exists()
        else None
    )
    return (
        json.loads(version_folder.read(_TOTALS_FILE))
        if version_folder and version_folder.has(_TOTALS_FILE)
        else {}
    )


def _find_volume_violations(
    floors: Sequence[VolumeCheck],
    before: Mapping[str, float],
    after: Mapping[str, float],
) -> Iterator[str]:
    for check in floors:
        old = before.get(check.name, 0)
        new = after[check.name]
        if old > 0 and (old - new) * 100 > old * check.max_fall:
            yield f"{check.name} fell from {old:.15g} to {new:.15g}, by more than {check.max_fall:g}%"
