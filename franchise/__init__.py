"""Eligibility and cohort analytics over a wiki's edit log, on Spark.

``sources`` reads and writes tables, ``functions`` holds column expressions,
``operators`` computes activity, eligibility, series and profiles, ``plans``
runs the daily job and ready-made jobs, ``streaming`` keeps results current
from the edit stream.
"""
