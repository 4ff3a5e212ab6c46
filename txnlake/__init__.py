"""A PySpark lakehouse for payment-card transactions.

Historical CSV exports and live JSON events are cleaned, deduplicated and merged into one star
schema, which feeds fraud reports, data-quality checks, fraud signals and models.
"""

__version__ = "0.2.0"
