"""Discover, read, clean and preview incoming reports without modifying the warehouse."""
