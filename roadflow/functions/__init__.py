"""Column expressions: parsing, bucketing, calendar fields, signal rules and message codecs."""
