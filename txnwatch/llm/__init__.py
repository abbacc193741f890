"""Training-data operators: deduplication, filters, mixing, tokenization and search.

Every operator takes DataFrames and returns a DataFrame. Functions that take
``(spark, folder)`` apply an operator to the tables of a folder.
"""
