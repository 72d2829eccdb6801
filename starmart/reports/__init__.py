"""Business reports. Each takes the star schema tables and returns a DataFrame."""
