"""Readers and writers of the recording, pose, interval and log tables."""
