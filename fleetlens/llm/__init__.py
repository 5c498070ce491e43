"""Preparation of text corpora for language-model training.

Every module holds one operation on a table of documents or web pages: filters,
duplicate removal, extraction, language and license labels, mixing, sharding and
tokenization. ``jobs`` applies them to the tables of a data folder. Nothing else in
``fleetlens`` depends on this subpackage.
"""
