"""Predefined jobs. Each takes a Spark session and the raw data directory, and returns a DataFrame.

Jobs that write tables also take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `.sql` files next to the jobs are reference implementations used by the
tests (see `askloom.plans.crosscheck`).
"""
