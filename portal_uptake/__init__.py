"""Patient-level tables and portal-activation analytics from raw health-system extracts, on PySpark."""

from portal_uptake.jobs.study import StudyOptions, run_study
from portal_uptake.jobs.study_outputs import StudyOutputs
from portal_uptake.plans.encounters import clean_encounters
from portal_uptake.plans.master import build_master
from portal_uptake.plans.patients import clean_patients
from portal_uptake.plans.summaries import ranked_summary
from portal_uptake.session import build_session
from portal_uptake.sources.layouts import (
    ENCOUNTERS,
    PATIENTS,
    MissingColumnError,
    conform,
)

__version__ = "0.1.0"

__all__ = [
    "ENCOUNTERS",
    "PATIENTS",
    "MissingColumnError",
    "StudyOptions",
    "StudyOutputs",
    "build_master",
    "build_session",
    "clean_encounters",
    "clean_patients",
    "conform",
    "ranked_summary",
    "run_study",
]
