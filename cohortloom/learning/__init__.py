"""Training, comparing and explaining risk models with Spark ML."""
