"""Fraud dashboard datasets and extracts for investigators."""
