"""Build, validate, load and maintain the star schema."""
