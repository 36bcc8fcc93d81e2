"""Jobs over a directory of Parquet tables, each returning a DataFrame.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a lazily planned DataFrame.
"""
