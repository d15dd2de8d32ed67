"""Runnable jobs: each reads the source tables from a folder and returns a DataFrame.

Every job takes ``(spark, source_dir)`` plus keyword parameters with documented
defaults, so it can be scheduled as is or composed into a larger run.
"""
