"""Batch jobs for the student and passenger tables.

Every job takes `(spark, tables)`, where `tables` is the input table directory, and returns a DataFrame. Jobs that
write data also take `output`, which defaults to a new directory under `spark.checkpoint.dir`. Each module has a
companion `<module>_sql` with equivalent DuckDB queries, where the results can be expressed in SQL.
"""
