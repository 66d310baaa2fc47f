"""Business reports on the loaded warehouse."""
