"""Rider capacity planning and delivery reporting on Apache Spark."""
