"""Operators that prepare text and embeddings as language-model training data.

Each module holds one operator with its own general interface;
``wellflow.llm.queries`` applies them to the standard tables.
"""
