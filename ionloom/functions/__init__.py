"""Column expressions and the few vectorised functions that run in Python workers."""
