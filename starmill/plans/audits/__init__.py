"""Audits for each build stage, and drill-down queries for failed checks."""
