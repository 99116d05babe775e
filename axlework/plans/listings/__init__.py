"""Used-car listings: parsing, profiling, cleaning and encoding."""
