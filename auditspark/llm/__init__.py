"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents, pages or vectors;
``queries`` binds them to a folder of Parquet tables. The rest of the
library does not depend on this package.
"""
