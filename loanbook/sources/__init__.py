"""Readers of the delivered tables and JSON envelopes, and the versioned table store."""
