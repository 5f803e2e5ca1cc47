"""Operators that turn web pages and documents into training data for language models.

Documents have a `doc_id` (bigint) and a `text`; pages have a `page_id`, a `url` and `html`. Every
operator first selects its required columns, so extra columns cannot cause name collisions, and
returns an empty result for empty input. Nothing else in lastleg imports this package.
"""
