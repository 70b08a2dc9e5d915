"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

A data folder holds the bronze logs and hand-kept tables as ``<table>.parquet``
datasets (see sellerlake.sources.tables). Jobs wire the plans in
sellerlake.plans to those tables with the parameters of the daily run; the
plans themselves take DataFrames and can be composed freely.
"""
