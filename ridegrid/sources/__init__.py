"""Readers and writers: landed CSV lines, the pickup topic, models, the keyed table."""
