"""Column expressions shared by the operators: segment and college tests,
white-space handling and rounding, all built-in Spark expressions."""
