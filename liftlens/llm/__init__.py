"""Text-corpus operators for preparing language-model training data.

Each module holds one operator with a general interface (any table, any column names);
``queries`` applies them to the landed tables ``documents``, ``pages``, ``labels`` and
``benchmark``.
"""
