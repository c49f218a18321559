"""Column expressions: ids, strict parsing, text, shares and times."""
