"""Tests for the parcelhouse library."""
