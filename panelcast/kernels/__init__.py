"""NumPy kernels for computations that SQL cannot express. Each runs in a task on one problem of bounded size."""
