"""tablewright: typed tables from large raw feeds on Spark.

Declare a table as ordered, typed columns (:mod:`tablewright.specs`); fit
DataFrames to it and report what does not fit
(:mod:`tablewright.operators.conform`); create, rebuild and load tables in
the Spark catalog (:mod:`tablewright.plans`); read and write them over JDBC
(:mod:`tablewright.sources.jdbc`); and keep them current from streams
(:mod:`tablewright.streaming`).
"""
