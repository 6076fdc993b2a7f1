"""Tests for playlist_engine."""
