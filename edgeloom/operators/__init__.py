"""DataFrame transformations that convert source records into rows of a label."""
