"""Reports on the health of the time-series store and the current values of its series."""
