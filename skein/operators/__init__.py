"""Analytics over the typed tables."""
