"""Delivery analytics: pickup wait times, distances, speeds and courier performance."""
