"""Column expressions for timestamps, JSON documents and contact details."""
