"""Training-data preparation: operators on text corpora and web pages.

Each module holds one operator on DataFrames, and the query that applies it
to the stored tables.
"""
