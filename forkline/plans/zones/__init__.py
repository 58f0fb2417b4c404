"""Validation, measurement, simplification and repair of delivery polygons."""
