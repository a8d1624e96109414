"""DataFrame transforms that build the star schema's facts and dimensions from source tables."""
