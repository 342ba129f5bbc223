"""End-to-end jobs over a folder of assay tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the tables it needs and
composes operators; nothing is computed until an action runs, so Catalyst sees the whole plan.
"""
