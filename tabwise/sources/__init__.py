"""Readers and writers: the readings feed, uploaded CSV files and CSV sinks."""
