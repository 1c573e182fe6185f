"""Readers and writers: raw messages, late files, and the stores."""
