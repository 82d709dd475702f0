"""Models that are fitted on unscaled labeled vectors and can be saved and loaded."""
