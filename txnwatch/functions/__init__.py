"""Column-expression helpers: exact money rounding, text folding, time cuts, seeded hashes.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage codegen.
"""
