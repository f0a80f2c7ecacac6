"""Column-level building blocks: trip measures, weather decoding, exact rounding."""
