"""The study's tables and reports.

Each module has two kinds of function. Transformations take DataFrames and are independent of the data source.
Entry points listed in ``REPORTS`` take ``(spark, data_dir)`` and read a directory of raw Parquet tables.
"""
