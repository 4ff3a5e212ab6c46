"""Data sources and storage: input feeds, CSV directories and the lake's Parquet tables."""
