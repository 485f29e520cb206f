"""DataFrame transformations for transfers."""
