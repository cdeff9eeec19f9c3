"""Tests for the text corpus operators. All texts and URLs are synthetic."""
