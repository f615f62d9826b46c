"""DataFrame operators that transform raw downloads into the catalog, the codebook and long-format responses."""
