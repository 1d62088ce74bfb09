"""Operators that turn a raw text corpus into training data for language models."""

from haulcast.runtime import register_pickle_by_value

# Task closures capture entire models and operators, whose methods reference helpers across the package.
register_pickle_by_value("haulcast")
