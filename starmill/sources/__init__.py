"""Readers and writers for delimited extracts, staging tables, stored tables and scratch space."""
