import os

# Starting Spark forks this process, and multithreaded OpenBLAS can hang after a fork.
os.environ["OPENBLAS_NUM_THREADS"] = "1"
