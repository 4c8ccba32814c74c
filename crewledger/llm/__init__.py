"""Operators that prepare text corpora for language model training.

Unless documented otherwise, each operator returns one row per input row (including duplicates),
treats null text as an empty string, and returns an empty result for empty input. Other columns
pass through unchanged, except that a result column replaces any input column of the same name.
"""
