"""Data quality: input validation, rejected row tracking and star schema integrity checks."""
