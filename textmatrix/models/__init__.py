"""Models fitted to word counts and to tall matrices."""
