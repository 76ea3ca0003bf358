"""Vectorized NumPy kernels for the geometry column functions, applied per Arrow batch."""
