"""Clinical rules implemented as DataFrame transformations."""

PATIENT = "patient_num"
