"""Column functions for text, codes, amounts and months, all made of built-in expressions."""
