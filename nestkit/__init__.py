"""nestkit: DataFrame operators for flat and nested records on Spark.

The library loads and validates JSON and text, computes grouped means and
parent-to-child ratios over joined tables or embedded arrays, turns
issue-tracker exports into typed tables, reports and hierarchies, applies
batches of changes to keyed tables and cleans and aggregates meter readings.

Every operator is a lazy function from DataFrames to a DataFrame; nothing is
collected to the driver except bounded metadata, and no session setting is
changed by an operator.
"""

__version__ = "0.1.0"
