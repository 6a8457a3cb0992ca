"""Readers for the raw inputs, the built-in dictionary, sinks and catalog staging."""
