"""Readers and writers for experiments, run databases, delimited files, spectra and models."""
