"""Batch jobs that read input paths and write output paths. Each is safe to rerun if interrupted.

Outputs are ``StoredTable`` directories, and every job returns its main result as a DataFrame.
"""
