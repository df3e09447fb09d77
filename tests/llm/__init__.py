"""Tests for the corpus operators. All texts, addresses, numbers and keys are synthetic."""
