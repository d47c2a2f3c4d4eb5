"""Column lists shared across reports."""

# Categorical columns of a patient extract.
RAW_CATEGORIES = (
    "portal_status",
    "birth_year_bin",
    "smoking_status",
    "omb_race",
    "omb_ethnicity",
    "first_race",
    "sex_assigned_at_birth",
)

# Categorical columns after cleaning, with smoking_group in place of smoking_status.
CLEAN_CATEGORIES = tuple(
    "smoking_group" if name == "smoking_status" else name for name in RAW_CATEGORIES
)

# The dimensions by which activation is reported.
DEMOGRAPHICS = (
    "birth_year_bin",
    "omb_race",
    "omb_ethnicity",
    "smoking_group",
    "sex_assigned_at_birth",
)

CLEAN_COLUMNS = (
    "patient_id",
    "portal_status",
    "birth_year_bin",
    "smoking_status",
    "smoking_group",
    "omb_race",
    "omb_ethnicity",
    "first_race",
    "sex_assigned_at_birth",
    "activated_flag",
)
