"""Readers and writers: the intake tables, cleaned CSV folders and text reports."""
