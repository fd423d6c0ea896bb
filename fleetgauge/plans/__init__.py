"""Predefined queries over a directory of tables.

Each plan is a function of `(spark, data_dir)` that reads `<data_dir>/<table>.parquet` and returns
a DataFrame. Plans that write files also accept `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Plans expressible in SQL have an equivalent `.sql` file of the same name.
"""
