"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads the stored tables it needs, applies the operators and returns the
result as a lazy DataFrame; nothing is collected to the driver.
"""
