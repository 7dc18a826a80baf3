"""Operators for building training corpora from text, vectors, pages and chats."""
