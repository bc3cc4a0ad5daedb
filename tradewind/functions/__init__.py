"""Column expressions: indicators, classifiers and JSON field coercion."""
