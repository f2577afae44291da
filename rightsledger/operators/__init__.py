"""DataFrame transformations. They take no paths, so they compose with any source or sink."""
