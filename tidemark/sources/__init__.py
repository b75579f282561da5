"""Readers and writers: tables, text files, message-bus payloads and sinks."""
