"""Data profiling reports. Each returns a DataFrame and leaves its input unchanged."""
