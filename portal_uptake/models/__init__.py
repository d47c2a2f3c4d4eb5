"""Statistical models, fitted on counts aggregated by label combination rather than on patient-level rows."""
