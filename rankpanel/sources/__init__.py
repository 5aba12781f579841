"""Inputs and outputs: stored tables, snapshot files, captured result pages,
partitioned writes, merges by natural key and CSV stages."""
