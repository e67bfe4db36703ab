"""Star schema table definitions, loads, the multi-stage build and incremental maintenance."""
