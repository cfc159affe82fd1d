"""Test suite for postbag."""
