"""Tests for the corpus operators. All text and personal data in these tests is synthetic."""
