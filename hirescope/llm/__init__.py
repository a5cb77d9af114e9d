"""Operators for preparing language-model training data: each works on a DataFrame of any size."""
