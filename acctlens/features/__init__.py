"""Computation, storage and validation of the 28 behavioural account features."""
