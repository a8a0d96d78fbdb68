"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns DataFrames. The modules are
independent of the rest of the library except for its session helpers.
"""
