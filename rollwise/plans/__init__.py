"""The feature, profiling, validation and scoring jobs built from the operators.

Each job is a function of DataFrames, with a ``run_<name>(spark, tables_dir)``
form that reads the input tables from a folder.
"""
