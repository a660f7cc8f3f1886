"""NumPy kernels for a single bounded-size block of vectors. The operators handle partitioning."""
