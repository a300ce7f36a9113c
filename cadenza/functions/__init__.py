"""Column expressions shared by the operators: money, months and name keys."""
