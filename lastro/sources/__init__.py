"""Readers and writers for table folders, the warehouse, landing folders, workbooks and CSV."""
