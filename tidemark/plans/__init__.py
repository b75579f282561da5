"""Named jobs: each reads a folder of tables and runs one operator chain.

Every job is a function ``(spark, folder) -> DataFrame``.  Where the result can be stated in
SQL, a reference query for DuckDB sits beside the job as a ``*_SQL`` constant; the tests
compare the two over the same tables."""
