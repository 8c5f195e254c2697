"""Readers and writers: polled payloads, the raw landing folder, the facts store."""
