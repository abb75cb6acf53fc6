"""Column expressions for dates, place names, coordinates and severity bands."""
