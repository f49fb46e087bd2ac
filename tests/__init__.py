"""Test suite for paysieve."""
