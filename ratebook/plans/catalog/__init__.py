"""Jobs that generate, register and audit series catalog entries based on the currency master."""
