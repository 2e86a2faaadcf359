"""Preparing text for language-model training: cleaning, deduplicating, formatting, packing and auditing corpora.

Operators take and return DataFrames and name their columns by argument;
``maskferry.llm.jobs`` applies them to whole lake tables. Nothing outside
this subpackage imports it.
"""
