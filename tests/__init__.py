"""Tests for the churnmart library."""
