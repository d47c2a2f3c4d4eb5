"""Tests for loading site files into stored tables. All records are synthetic."""

from datetime import datetime

import pytest

from portal_uptake.jobs.site_tables import SiteTables

FILES = {
    "patients/1.csv": "DurableKey,PortalStatus\n1,Activated\n2,Declined\n1,Declined\n",
    "encounters/1.csv": "DurableKey,EncounterKey,Date,Clinic,Type\n1,a,2024-01-02,North,Lab\n1,,1/3/2024, North ,NA\n",
    "encounters/2.csv": "DurableKey,clinic,Type,EncounterType\n1,north,x,Visit\n1,unknown,y,Lab\n9,East,z,Lab\n",
    "encounters/3.csv": "Clinic\nWest\n",
}


def test_load_is_idempotent_and_master_uses_stored_tables(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    tables = SiteTables(spark, tmp_path / "store")
    paths = (tmp_path / "patients", tmp_path / "encounters")
    tables.load(*paths)
    stored_paths = sorted((tmp_path / "store").rglob("*"))
    tables.load(*paths)
    assert sorted((tmp_path / "store").rglob("*")) == stored_paths
    assert "3.csv" in "".join(
        part.read_text()
        for part in (tmp_path / "store/_set_aside/encounters").glob("*.csv")
    )

    (tmp_path / "encounters/2.csv").write_text("DurableKey\n2\n")
    with pytest.raises(FileExistsError, match="other files"):
        tables.load(*paths)
    columns = (
        "patient_id",
        "encounter_count",
        "last_encounter_date",
        "clinics",
        "encounter_types",
    )
    master_df = tables.master().select(*columns)
    assert sorted(master_df.collect()) == [
        ("1", 3, datetime(2024, 1, 2), 2, 2),
        ("2", 0, None, 0, 0),
    ]
    assert tables.encounters().count() == 5
