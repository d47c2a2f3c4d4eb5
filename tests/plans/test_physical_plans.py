"""Check the main reports for cluster performance regressions using Spark's physical plans for large tables."""

import re

import pytest

from portal_uptake.functions.dates import ISO_DATE
from portal_uptake.jobs.reports import REPORTS
from portal_uptake.plans.encounter_quality import (
    find_repeated_keys,
    link_ids,
    repair_totals,
)
from portal_uptake.plans.encounters import clean_encounters
from portal_uptake.session import BROADCAST_BYTES, temporary_settings
from portal_uptake.sources.tables import read_encounter_rows
from tests import made_up
from tests.support import stages_of

# HotSpot does not JIT-compile methods above this bytecode size, so they run several times slower.
JIT_LIMIT = 8000


@pytest.fixture
def explain(spark, sample_dir, capsys):
    static_plan_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    def get_plan(name, mode="formatted"):
        with temporary_settings(spark, static_plan_settings):
            REPORTS[name](spark, sample_dir).explain(mode)
        return capsys.readouterr().out

    return get_plan


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


def test_master_scans_and_shuffles_each_extract_once(explain):
    plan = explain("attach_encounters")
    operators = parse_operators(plan)
    assert operators.count("Scan") == 2 and "notes" not in plan and "Python" not in plan
    pre_shuffle_operators = [
        operators[i - 1]
        for i, operator in enumerate(operators)
        if operator == "Exchange"
    ]
    assert pre_shuffle_operators == ["WindowGroupLimit", "HashAggregate"]


def test_reports_prune_unused_columns(explain):
    assert re.findall(r"ReadSchema: (.*)", explain("smoking_recode")) == [
        "struct<smoking_status:string>"
    ]
    schemas = re.findall(r"ReadSchema: (.*)", explain("encounter_dates"))
    assert schemas == ["struct<source_order:bigint,encounter_date:string>"]


@pytest.mark.parametrize("report", [find_repeated_keys, link_ids, repair_totals])
def test_salted_joins_scan_encounters_twice(spark, tmp_path, report):
    rows = [
        {
            "source_order": n,
            "patient_durable_key": f"0{n % 3}",
            "encounter_key": f"{n % 999}",
        }
        for n in range(1000)
    ]
    raw = read_encounter_rows(
        spark, made_up.write_tables(tmp_path, encounters_raw=rows)
    )
    extra_args = (
        [spark.sql("SELECT '1' AS patient_id")] if report is repair_totals else []
    )
    with temporary_settings(spark, {BROADCAST_BYTES: "0"}):
        stages = stages_of(
            spark,
            lambda: report(
                clean_encounters(raw, date_formats=[ISO_DATE]), *extra_args
            ).collect(),
        )
    assert sum(stage.inputRecords() for stage in stages) // len(rows) == 2


@pytest.mark.parametrize(
    "name",
    [
        "orphan_encounters",
        "date_format_loss",
        "encounter_reconciliation",
        "follow_up_gaps",
    ],
)
def test_encounters_are_aggregated_before_first_shuffle(explain, name):
    plan = explain(name)
    operators = parse_operators(plan[plan.index("encounters_raw") :])
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize(
    "name",
    [
        "attach_encounters",
        "date_format_loss",
        "dropped_duplicate_rows",
        "recode_by_rules",
    ],
)
def test_generated_code_stays_within_jit_limit(explain, name):
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(name, "codegen"))))
        <= JIT_LIMIT
    )
