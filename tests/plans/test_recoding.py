from portal_uptake.columns import RAW_CATEGORIES
from portal_uptake.plans.patients import deduplicate_patients, standardize
from portal_uptake.plans.recoding import apply_rule_table
from portal_uptake.sources.tables import read_patient_rows, read_table
from portal_uptake.sql_definitions import load_sql_definition
from tests.support import assert_matches_sql


def test_recoding_matches_sql_when_rules_exceed_inline_limit(spark, odd_dir):
    patients = deduplicate_patients(
        standardize(read_patient_rows(spark, odd_dir))
    ).select("patient_id", *RAW_CATEGORIES)
    recoded = apply_rule_table(
        patients, read_table(spark, odd_dir, "recode_rules"), max_inlined=2
    )
    assert_matches_sql(recoded, load_sql_definition("recode_by_rules"), odd_dir)
