"""Data profiles of the raw inputs, including duplicates and nulls, that show what cleaning must handle."""
