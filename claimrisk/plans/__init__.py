"""End-to-end jobs: each reads tables by path, runs operators and overwrites its output.

A job is called as ``job(spark, *input_paths, output_path)``, and returns its main table.
"""
