"""NumPy kernels for the few operations that SQL cannot express, such as ring traversal.

Spark controls how rows are partitioned across tasks. A kernel sees only one Arrow batch at a time.
"""
