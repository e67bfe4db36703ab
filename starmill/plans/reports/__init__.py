"""Business reports. Each returns the same rows whether run on a built warehouse or on staging tables."""
