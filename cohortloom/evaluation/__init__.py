"""Model evaluation metrics. Inputs are scored rows with a 0/1 ``outcome``, a ``probability`` and any grouping keys."""

MODEL = "model_name"
