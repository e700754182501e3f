"""Readers and writers: landing-folder listing, trip-file loads, the zone CSV and table sinks."""
