"""Ready-made jobs over the landed tables.

Each public function takes ``(spark, tables_dir)``, reads the landed tables it
needs from ``tables_dir`` (one Parquet dataset per table, named after it) and
returns a lazy DataFrame. The functions compose: a build is the input of
scoring, scoring the input of lead selection, and so on, so Spark plans each
job as a whole.
"""
