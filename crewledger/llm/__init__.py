"""Operators that turn a crawl into training data for language models.

They work on any DataFrame with the columns that they name, mostly ``doc_id`` and ``text``. Unless
an operator says otherwise:

- A null text counts as empty, and every text is processed whole, however long.
- Every input row gives one output row. Repeated rows and null ids are rows like any other.
- Other columns pass through, and an output column replaces an input column of the same name.
- An empty table gives an empty result with the usual columns.
"""
