"""DataFrame-to-DataFrame steps of the studies."""
