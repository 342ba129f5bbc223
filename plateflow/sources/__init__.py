"""Readers for the assay tables and workbooks, and sinks for reports."""
