"""Preparation of training text for language models: filtering, deduplication,
decontamination, labelling, mixing and sharding of document tables.

A document table has the columns ``doc_id``, ``text``, ``lang`` and ``source``;
other columns pass through where an operator returns documents.
"""
