"""Built-in jobs. Each is a function that takes a SparkSession and an input directory and returns its result.

Jobs that persist state take a `work_dir`. Rerunning with the same directory resumes from the saved state; without
one, they start from scratch in the cluster's shared directory. Each module has a companion `<module>_sql` with
DuckDB reference queries for the results expressible in SQL, and the tests compare the two.
"""
