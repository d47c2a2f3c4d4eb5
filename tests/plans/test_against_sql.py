"""Test that every report with a SQL definition returns the same results as that definition."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import portal_uptake
from portal_uptake.jobs.reports import REPORTS
from portal_uptake.sql_definitions import load_sql_definition
from tests.support import assert_matches_sql

SQL_DEFINITION_NAMES = {
    path.stem for path in Path(portal_uptake.__file__).parent.rglob("*.sql")
}

# Reports that switch to salting, slicing or iteration when their data exceeds the per-task or broadcast limit.
SIZE_DEPENDENT = [
    "activation_at_encounter",
    "distinct_categories",
    "dropped_duplicate_rows",
    "linked_patient_ids",
    "outreach_list",
    "patient_status_history",
    "repeated_encounter_keys",
    "status_mix_by_group",
    "stratified_activation_odds",
]


def compare(spark, name, data_dir):
    assert_matches_sql(
        REPORTS[name](spark, data_dir), load_sql_definition(name), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Return a future for each selected comparison. They run concurrently because each leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    data_dirs = {
        dataset: request.getfixturevalue(f"{dataset}_dir")
        for dataset in {case["data"] for case in cases}
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (case["name"], case["data"]): pool.submit(
                compare, spark, case["name"], data_dirs[case["data"]]
            )
            for case in cases
        }


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name in SQL_DEFINITION_NAMES]
)
def test_report_matches_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_report_matches_sql_on_large_data_code_paths(spark, name, odd_dir, as_if_huge):
    compare(spark, name, odd_dir)
