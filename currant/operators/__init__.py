"""Generic DataFrame operators: nesting, merging, checks, trends, history and graphs."""
