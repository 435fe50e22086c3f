"""Operators that prepare text, chat, link and vector data for language-model training."""
