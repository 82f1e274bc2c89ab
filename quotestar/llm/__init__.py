"""Preparing text for language-model training: cleaning, de-duplication, tokens and archives.

Each module holds one operator with a general interface over DataFrames.
`reports` applies the operators to the tables of one folder.
"""
