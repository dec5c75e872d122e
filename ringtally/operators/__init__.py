"""DataFrame transformations that build the three daily reports without writing output."""
