"""Column expressions. All use built-in Spark functions and run in generated code.

Building an expression costs one JVM call per operator. Columns are immutable and not bound to a
DataFrame, so the large expressions used by every job and micro-batch are cached.
"""
