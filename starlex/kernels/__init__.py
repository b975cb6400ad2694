"""NumPy kernels that run inside Spark tasks, each on one bounded batch or shard of rows."""
