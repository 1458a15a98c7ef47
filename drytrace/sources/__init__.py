"""Inputs and outputs: the stored tables, CSV dialect scans, the file catalog and sinks."""
