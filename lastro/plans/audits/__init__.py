"""Reconciliation and data quality checks that explain discrepancies and omissions in reports."""
