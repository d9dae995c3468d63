"""Readers and append-only writers. Existing files and directories are never deleted or overwritten."""
