"""Models and fitting routines for route modes, travel times, zones, tolerances, matching and centre lines."""
