"""Reusable operators: functions that take and return DataFrames."""
