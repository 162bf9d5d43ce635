"""Load vendor rates into the time-series store and audit those loads."""
