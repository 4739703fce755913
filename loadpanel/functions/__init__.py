"""Column expressions (scalar functions) shared by the operators."""
