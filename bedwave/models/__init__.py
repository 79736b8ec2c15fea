"""Models that are fitted to pressure channels and bursts."""
