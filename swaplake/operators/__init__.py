"""DataFrame-in, DataFrame-out operators of the swap lakehouse."""
