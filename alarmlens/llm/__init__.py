"""Preparation of text corpora for language models.

Each module holds one operator on documents, pages, conversations or vectors:
secret removal, source mixing, tokenising, near-duplicate groups, toxicity,
quality rules, nearest neighbours, URL filters, page text and chat formatting.
``queries`` applies them to stored tables.
"""
