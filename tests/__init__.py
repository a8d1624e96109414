"""Tests for the rosterlake library."""
