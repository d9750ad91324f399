"""Readers and writers: warehouse tables, archived API payloads and delimited stages."""
