"""Cleaning, metrics and models for vehicle counts from traffic cameras."""
