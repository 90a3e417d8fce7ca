"""Query jobs: each takes (spark, data folder) and returns a DataFrame.

Modules group the jobs by theme.  Where a job's answer can be stated in
plain SQL, the SQL sits beside the job as a module constant named for what
it computes; the tests run it in DuckDB over the same tables and compare.
"""
