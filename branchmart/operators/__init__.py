"""Snapshot, staging, union and report operators over DataFrames."""
