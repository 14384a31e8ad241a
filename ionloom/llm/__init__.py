"""Training data preparation for language models: extraction, filtering, deduplication and packing.

Each operator has its own module and takes and returns DataFrames. `ionloom.llm.queries` applies
them to a directory of tables. Nothing else in ionloom depends on this package.
"""
