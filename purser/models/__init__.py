"""Models fitted to the passenger manifest."""
