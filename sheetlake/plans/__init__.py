"""Plans that chain operators into loads: preparation, loading, checks, events."""
