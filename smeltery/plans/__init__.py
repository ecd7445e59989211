"""Jobs that apply the operators to specific tables, with one package per domain.

A function taking ``(spark, data_dir)`` is a complete job: it reads its input tables from that
directory and returns its result. Intermediate data is written to a scratch directory. The underlying
functions take DataFrames and tables instead, so they can be used with a persistent warehouse.
"""
