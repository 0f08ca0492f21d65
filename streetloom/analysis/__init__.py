"""Reports on feeds, layers and built networks."""
