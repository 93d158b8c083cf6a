"""Preparing text corpora for language-model training.

Every operator is a function over Spark DataFrames in a module of its own;
:mod:`marketlens.llm.queries` applies them to the tables of a data folder.
"""
