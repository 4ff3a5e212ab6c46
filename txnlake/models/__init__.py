"""Models trained on historical transactions, stored as small tables and applied as plain column expressions."""
