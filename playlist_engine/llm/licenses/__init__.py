"""Detect license statements by ordered signature rules, with built-in functions only."""
