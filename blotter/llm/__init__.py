"""Operators that turn a web-scale text corpus into training data.

Every operator takes and returns DataFrames; ``queries`` applies them to whole tables.
"""
