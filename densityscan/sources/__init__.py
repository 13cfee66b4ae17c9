"""Reading, cleaning and writing point tables."""
