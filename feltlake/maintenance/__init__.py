"""Archive maintenance and core table repair jobs."""
