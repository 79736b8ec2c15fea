"""Waveform operators, implemented as DataFrame transformations."""
