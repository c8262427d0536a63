"""Readers and writers for the student-record tables."""
