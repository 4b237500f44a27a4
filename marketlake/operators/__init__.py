"""DataFrame transformations that are independent of storage layout."""
