"""Joins, windows and graph algorithms that stay parallel under data skew.

An export that never rolls over puts a large share of all messages under one file, encounter and
bed. The operators use these helpers so that a hot key is never processed by a single task.
"""
