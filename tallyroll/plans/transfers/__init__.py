"""Graph analysis of transfers between savings accounts."""
