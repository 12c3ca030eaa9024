"""Operators that prepare a text corpus for language model training. See README.md in this folder for details.

Nothing else in the library imports this subpackage, so it can be left out of an installation.
"""
