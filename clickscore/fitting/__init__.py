"""Model fitting. Spark aggregates the examples, and only the sums are collected to the driver."""
