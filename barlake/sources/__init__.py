"""Readers and writers: landing tables, landed CSV files, vendor pulls and report sinks."""
