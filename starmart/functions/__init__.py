"""Column expressions: JSON coercion and calendar parts."""
