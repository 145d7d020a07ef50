"""Column expressions: date parsing, code lookups, bands and validity checks."""
