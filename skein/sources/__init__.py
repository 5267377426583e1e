"""Readers that turn raw lines into typed tables, and the view catalog."""
