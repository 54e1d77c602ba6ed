"""Customer entity resolution: household grouping and duplicate detection."""
