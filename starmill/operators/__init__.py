"""Generic DataFrame operators for dimensional models, with no order- or store-specific logic."""
