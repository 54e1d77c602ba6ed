"""Rules and features for detecting fraud and booking errors."""
