"""Input tables, consolidated history, district data and stored outputs."""
