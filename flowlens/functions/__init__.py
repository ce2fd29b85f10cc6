"""Column expressions shared by the flowlens operators."""
