"""Balances over time: statements, positions and interest."""
