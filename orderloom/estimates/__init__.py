"""Approximate reports built on sketches, whose size is bounded regardless of data volume."""
