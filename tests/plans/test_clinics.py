from portal_uptake.plans.clinics import activation_by_clinic
from portal_uptake.sql_definitions import load_sql_definition
from tests import made_up
from tests.support import assert_matches_sql, max_rows_per_task, stages_of


def test_task_count_scales_with_encounter_count(spark, tmp_path_factory, task_limit):
    patients = [
        {
            "source_order": n,
            "durable_key": f"{n}",
            "portal_status": "Activated" if n % 3 else "Pending",
        }
        for n in range(150)
    ]
    visits = [
        {"source_order": n, "patient_durable_key": f"{n % 151}", "clinic": f"c{n % 37}"}
        for n in range(4000)
    ]
    source_dir = made_up.write_tables(
        tmp_path_factory.mktemp("whole"), patients_raw=patients, encounters_raw=visits
    )
    split_dir = str(tmp_path_factory.mktemp("parts"))
    for table in ("patients_raw.parquet", "encounters_raw.parquet"):
        spark.read.parquet(f"{source_dir}/{table}").write.option(
            "maxRecordsPerFile", 100
        ).parquet(f"{split_dir}/{table}")

    original_settings, reports = spark.conf.getAll, []
    stages = stages_of(
        spark, lambda: reports.append(activation_by_clinic(spark, split_dir))
    )
    assert max_rows_per_task(stages) <= 2 * task_limit
    assert spark.conf.getAll == original_settings
    assert_matches_sql(
        reports[0], load_sql_definition("activation_by_clinic"), source_dir
    )
