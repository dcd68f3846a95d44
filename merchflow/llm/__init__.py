"""Training-data operators over tables of documents: deduplication, filtering, encoding, archives.

Nothing else in the library imports this subpackage. Operators take DataFrames and column names;
``merchflow.llm.jobs`` applies them to the tables under a folder.
"""
