"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Unless an operator documents otherwise, null text
is treated as empty, duplicate rows produce duplicate results, empty input produces empty output, and an
output column replaces any input column of the same name.
"""
