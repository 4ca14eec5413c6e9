"""DataFrame transformations. None of them writes to a warehouse table."""
