"""Data quality checks for the lake and the warehouse: integrity, plausibility and trends."""
