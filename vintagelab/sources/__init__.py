"""Readers and writers: declared source schemas, versioned mart storage, JSON export."""
