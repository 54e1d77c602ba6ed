"""Customer transaction volume, frequency and regularity."""
