"""Reconstruct full state and history by replaying partial updates."""
