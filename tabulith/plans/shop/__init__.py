"""Customer journey analysis of how visitors move between the aisles of a shop."""
