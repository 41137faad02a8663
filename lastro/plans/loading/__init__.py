"""Warehouse setup and report loading."""
