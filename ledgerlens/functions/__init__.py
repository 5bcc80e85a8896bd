"""Column builders used across the operators."""
