"""Structured Streaming drivers of the controllers, the click models and the monitors."""
