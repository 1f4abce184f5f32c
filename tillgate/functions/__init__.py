"""Column expressions, and the NumPy arithmetic that tasks apply to one picture or clip."""
