"""Column expressions: dates, header names, missing-value tokens and text tidying."""
