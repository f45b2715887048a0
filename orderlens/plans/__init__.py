"""Cleaning jobs and KPI queries, one module per subject.

Every query is a function of DataFrames that returns a DataFrame, plus a
``*_from`` twin that takes ``(spark, base)`` and reads the raw tables from
the folder ``base`` itself.
"""
