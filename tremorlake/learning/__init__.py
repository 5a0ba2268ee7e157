"""Models fitted on the full catalogue. Only their small parameter sets are collected to the driver."""
