"""Prepare the planning inputs: sheets, revisions, data quality checks and rider requirements."""
