"""DataFrame-in, DataFrame-out operators of the catalog, its loads and carts."""
