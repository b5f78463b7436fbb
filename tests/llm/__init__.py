"""Tests of the corpus operators. All texts, URLs and insults in them are made up for the tests."""
