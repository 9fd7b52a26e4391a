"""Preparation of text corpora for language-model training.

Quality rules, exact and near duplicates, source mixing, tokenizing, token
files, page extraction, host trust, sharding and text scoring. Every operator
takes DataFrames and returns DataFrames; ``jobs`` applies them to the tables
of a data folder.
"""
