"""Operators that prepare a text corpus for language-model training.

Each module holds one operator; :mod:`mallpulse.llm.queries` applies them to the
shared tables with production parameters.  Nothing else in the library imports
this subpackage.
"""
