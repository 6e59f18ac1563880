"""Column expressions: names, percentages, seat tiers, labels and regions.

Each function takes and returns ``pyspark.sql.Column`` objects built from
Spark's own functions, so they run inside whole-stage code generation.
"""
