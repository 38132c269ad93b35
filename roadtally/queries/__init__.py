"""Entry points for all jobs and analyses, as functions of ``(spark, data_dir)``. Inputs are read from ``data_dir``.

Jobs that persist tables write them to a new location in the cluster's shared directory. Where a result can be
expressed in plain SQL, a constant next to the function holds a DuckDB reference query, written for clarity
rather than scale. The tests compare the two results.
"""
