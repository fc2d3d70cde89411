"""Catalog analyses: functions from DataFrames to lazy DataFrames."""
