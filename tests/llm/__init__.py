"""Tests for the corpus operators. All texts they build are synthetic."""
