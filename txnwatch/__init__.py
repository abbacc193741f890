"""txnwatch: fraud analytics over bank account, transaction and alert tables on Spark.

Operators take and return DataFrames; nothing here creates a session or pulls table
rows to the driver. See ``txnwatch.jobs`` for entry points that read a folder of tables.
"""

__all__ = ["schema", "jobs"]
