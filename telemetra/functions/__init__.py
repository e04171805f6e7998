"""Column expressions shared by the operators: text rules, topics, time."""
