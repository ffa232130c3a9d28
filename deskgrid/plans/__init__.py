"""The jobs, one module per subject area.

Each job is a plain function over conformed tables that returns a lazy
DataFrame; a companion ``*_job(spark, folder)`` loads the tables from a
folder and runs it with the standard parameters.
"""
