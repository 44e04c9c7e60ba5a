"""Column expressions and small date helpers shared by the operators."""
