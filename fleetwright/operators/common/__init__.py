"""Skew-resistant joins, ordering and percentiles for data where one key holds most rows."""
