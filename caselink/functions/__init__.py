"""Column expressions and vectorized scoring kernels."""
