"""Backups, spreadsheet exports and restores."""
