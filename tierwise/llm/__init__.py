"""Operators for preparing language-model training text.

Every module works on tables of documents or web pages and can be used alone;
``tierwise.llm.jobs`` applies each operator to a whole table of a data folder.
Nothing else in the library imports this subpackage.
"""
