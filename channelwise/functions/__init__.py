"""Column expressions: parsers, text normalisation and value rendering."""
