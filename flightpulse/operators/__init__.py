"""DataFrame-to-DataFrame building blocks: lookups, prior-year joins, windows, comparisons."""
