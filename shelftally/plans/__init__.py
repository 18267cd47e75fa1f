"""Batch jobs for the monthly pipeline, from raw sheets to published report datasets.

Each job takes an input directory and an optional ``out_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
