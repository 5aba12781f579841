"""Spark-native analytics for admission cut-off panels.

Ranks published per year and counselling round are loaded from raw snapshot
files or captured result pages, normalised into a star schema, turned into a
history of lag and moving-average features, used to train and apply a
random-forest forecast, and summarised as trend tables.
"""
