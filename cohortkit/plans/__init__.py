"""Batch jobs that apply the operators and models to the student tables.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
also write tables, reports or models take an optional ``out_dir``.
"""
