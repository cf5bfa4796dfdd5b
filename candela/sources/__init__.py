"""Readers of the input tables and landed CSV lines, and report sinks."""
