"""Verify that every job with a SQL specification matches it exactly and has a scalable query plan."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter

from spendloom.jobs import JOBS, refresh_catalog, refresh_warehouse
from spendloom.sources.schemas import SOURCE_SCHEMAS
from spendloom.sources.tables import publish
from spendloom.specifications import has_specification
from tests.awkward import generate_edge_case_rows
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_specification,
    sample_data_dir,
    run_cases_concurrently,
    write_sources,
)

# The catalog is shared across sessions, so jobs that publish to it are tested separately.
ALL_JOBS = {
    job.__name__: job
    for jobs in JOBS.values()
    for job in jobs
    if "sources" in inspect.signature(job).parameters
    and job not in (refresh_catalog, refresh_warehouse)
}
JOBS_WITH_SPECIFICATION = [name for name in ALL_JOBS if has_specification(name)]
CORE_JOBS = ["spend_facts", "po_facts", "pr_facts", "s2c_facts", "supplier_scorecard"]

# Maps each input scenario to its applicable jobs and the subset that is checked in every test run.
SCENARIOS = {
    "large": (JOBS_WITH_SPECIFICATION, JOBS_WITH_SPECIFICATION),
    "warehouse": (JOBS_WITH_SPECIFICATION, CORE_JOBS),
    "awkward": (JOBS_WITH_SPECIFICATION, JOBS_WITH_SPECIFICATION),
    "empty": (ALL_JOBS, ALL_JOBS),
    "nulls": (ALL_JOBS, ALL_JOBS),
}
CASES = [
    pytest.param(
        (scenario, name),
        id=f"{scenario}-{name}",
        marks=[] if name in default_jobs else pytest.mark.exhaustive,
    )
    for scenario, (job_names, default_jobs) in SCENARIOS.items()
    for name in job_names
]


def assert_plan_scales(df):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython",
        df._jdf.queryExecution().sparkPlan().toString(),
    )


@pytest.fixture(scope="module", autouse=True)
def inspected_writes():
    """Check the query plan of every write when broadcast joins are disabled, since reading it back shows only a scan."""

    def wrap_with_plan_check(write):
        def checked_write(writer, *args, **kwargs):
            if writer._spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
                assert_plan_scales(writer._df)
            write(writer, *args, **kwargs)

        return checked_write

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                method,
                wrap_with_plan_check(getattr(DataFrameWriter, method)),
            )
        yield


@pytest.fixture(scope="module")
def folders(tmp_path_factory, awkward):
    synthetic_data = {
        "large": generate_edge_case_rows(seed=2),
        "empty": {},
        "nulls": {
            table: [{}, {}] for table in SOURCE_SCHEMAS if table != "supplier_master"
        },
    }
    source_dirs = {
        scenario: write_sources(tmp_path_factory.mktemp(scenario), tables)
        for scenario, tables in synthetic_data.items()
    }
    return source_dirs | {"awkward": awkward}


@pytest.fixture(scope="module")
def checks(request, spark, folders):
    def check_job(scenario, job_name):
        source_dir = (
            str(sample_data_dir() / "sf0.01")
            if scenario == "warehouse"
            else folders[scenario]
        )
        session = spark.newSession()
        for key, value in LARGE_DATA_SETTINGS.items() if scenario == "large" else ():
            session.conf.set(key, value)
        result_df = ALL_JOBS[job_name](session, source_dir)
        assert_plan_scales(result_df)
        if job_name in JOBS_WITH_SPECIFICATION:
            assert_matches_specification(
                result_df,
                source_dir,
                job_name,
                may_be_empty=scenario in ("empty", "nulls"),
            )
        else:
            assert result_df.toArrow().num_rows <= 2

    yield from run_cases_concurrently(request, check_job)


def test_plan_check_detects_cross_join_on_publish(spark, as_if_large):
    with pytest.raises(AssertionError, match="Cartesian"):
        publish(spark.range(2).crossJoin(spark.range(2).toDF("other")), None, "product")


@pytest.mark.parametrize("case", CASES)
def test_job_matches_sql_specification(checks, case):
    checks[case].result()
