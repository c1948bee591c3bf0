"""Operators for preparing text corpora: filtering, deduplication, extraction, archiving, packing and scoring.

The subpackage stands alone: it uses the library's session helpers, and no
other part of the library imports it.
"""
