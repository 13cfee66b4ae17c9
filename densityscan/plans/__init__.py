"""End-to-end jobs, fleet analyses, models and the catalog of standard analyses."""
