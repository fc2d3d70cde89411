"""lapis: laptop-catalog analytics on Spark DataFrames.

Every analysis is a function from DataFrames to a lazy DataFrame, so Catalyst
sees the whole plan: filters and projections reach the Parquet scan, partial
aggregation runs before each shuffle, and small lookup tables are broadcast only
after their size has been checked.  ``lapis.jobs`` binds each analysis to a folder
of tables.
"""

__all__ = ["jobs"]
