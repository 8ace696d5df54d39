"""Operators for preparing large text corpora for language-model training.

Every operator is a function from DataFrame to DataFrame. Texts are always
processed whole; rows are never sampled, capped or dropped to escape skew.
"""
