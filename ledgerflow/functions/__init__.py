"""Column expressions: parsing of landed text, bands, reproducible random draws."""
