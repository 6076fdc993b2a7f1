"""Prepare text for language-model training: extract, filter, deduplicate, scrub and pack it.

Nothing outside this subpackage depends on it. Unless documented otherwise, operators preserve all
input rows and columns and append their output columns. Empty input therefore produces empty
output, duplicate rows get identical results, and nulls in unused columns pass through.
Output columns overwrite input columns of the same name; no other column names are reserved.
"""
