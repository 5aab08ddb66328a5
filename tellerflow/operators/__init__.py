"""Generic DataFrame operators, parameterized by keys, schemas and rules."""
