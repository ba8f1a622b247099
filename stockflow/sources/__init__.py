"""Readers and writers: stored tables, CSV drops and keyed layouts."""
