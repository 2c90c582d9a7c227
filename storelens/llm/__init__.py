"""Preparing text corpora for language-model training.

Every operator takes DataFrames and the names of the columns to use, and works
on whole texts.  A null text counts as an empty one unless an operator says
otherwise.  ``queries`` holds one ready-made job per operator.
"""
