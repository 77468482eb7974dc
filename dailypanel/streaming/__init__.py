"""Continuous maintenance of the staged panels from streamed deliveries."""
