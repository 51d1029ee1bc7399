"""Column expressions shared by the operators: the tick clock, text parsing, small linear algebra."""
