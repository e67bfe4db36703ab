"""Statistical models of order data. Like reports, they run on a warehouse or directly on staging tables."""
