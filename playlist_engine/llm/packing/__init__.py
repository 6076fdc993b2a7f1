"""Tokenize documents and pack them into training sequences with little padding."""
