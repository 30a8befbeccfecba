"""Column expressions and vectorized kernels that run on executors."""
