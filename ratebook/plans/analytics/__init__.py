"""Metrics derived from the vendor rates: cross rates, risk, pegs and similarity."""
