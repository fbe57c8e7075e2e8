"""DataFrame-to-DataFrame transformations. None of them writes its own table."""
