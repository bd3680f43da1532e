"""Country- and station-level climate analyses built on the generic time series operators."""
