"""Operators for converting rider requirements into shift capacities and evaluating staffing plans."""
