"""DataFrame-in, DataFrame-out operators; none of them collects data to the driver."""
