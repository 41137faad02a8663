"""Analyses of fixed-income and variable-income orders."""
