"""In-memory kernels that run within a single task, on input whose size Spark has already bounded."""
