"""Column expressions: parsing of raw text, geography and stable hashing."""
