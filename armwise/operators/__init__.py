"""DataFrame transformations in long format: experiments and metrics are rows, not columns."""
