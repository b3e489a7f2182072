"""Column expressions used by the credit-risk operators."""
