"""Tests for the text operators. All texts, labels, URLs and credentials are synthetic."""
